from importlib.resources import files

from quarry.llm.license_texts import KNOWN_TEXTS, MIT
from quarry.llm.licenses import known_digests, licensed
from tests.llm.samples import SCHEMA, frame


def test_entire_texts_and_notices(spark):
    changed = "The MIT Licence (MIT)\n\nCopyright (c) 2020 Somebody\n\n" + MIT.upper().replace("\n", "\n  ")
    texts = [changed, MIT + " and more", "Words.\nReleased under the MIT license", "licensed under cc by-nc 4.0!!", None, "", "--"]
    rows = {r["doc_id"]: (r["license"], r["notices"]) for r in licensed(frame(spark, texts), known_digests(spark)).collect()}
    assert rows == {0: ("MIT", []), 1: (None, []), 2: (None, ["MIT"]), 3: ("CC-BY-NC-4.0", ["CC-BY-NC-4.0"]),
                    4: (None, []), 5: (None, []), 6: (None, [])}
    assert licensed(spark.createDataFrame([], SCHEMA), known_digests(spark)).count() == 0


def test_every_known_notice_is_found_as_a_line(spark):
    notices = [(name, text) for name, text in KNOWN_TEXTS if "\n" not in text]
    docs = frame(spark, [f"Some words.\n  {text}.\nMore words." for _, text in notices])
    found = {r["doc_id"]: r["notices"] for r in licensed(docs, known_digests(spark)).collect()}
    assert found == {k: [name] for k, (name, _) in enumerate(notices)}


def test_long_licences_are_known_as_a_whole(spark):
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]
    texts = [files("quarry.llm").joinpath(f"license_files/{name}.txt").read_text("utf-8") for name in names]
    texts.append(texts[0].split("APPENDIX")[0])
    found = {r["doc_id"]: r["license"] for r in licensed(frame(spark, texts), known_digests(spark)).collect()}
    assert found == dict(enumerate([*names, "Apache-2.0"]))


def test_any_line_breaks_and_statements_in_front(spark):
    whole = {name: text for name, text in KNOWN_TEXTS if len(text) > 500 and not text.lstrip().lower().startswith("copyright")}
    short = {name: text for name, text in whole.items() if len(text) < 3000}
    assert {"MIT", "ISC", "BSD-3-Clause"} <= set(short)
    texts, names = [], []
    for name, text in short.items():
        words = text.split()
        breaks = [k for k, w in enumerate(words) if w.lower() == "copyright"]
        wrapped = " ".join("\n" + w if k in breaks else w for k, w in enumerate(words))
        one_line = f"Copyright (c) 2020, 2021 Some Body. {' '.join(words)}"
        for changed in (wrapped, *([one_line] if words[0] in ("Permission", "Redistribution") else [])):
            texts.append(changed)
            names.append(name)
    docs = frame(spark, texts)
    found = licensed(docs.union(docs), known_digests(spark)).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == sorted(list(enumerate(names)) * 2)
