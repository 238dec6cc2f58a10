"""Text cleaning and tokenising as JVM-side column expressions."""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default stop words removed from question tokens.
STOP_WORDS = ("the", "a", "to", "of", "and", "in", "is", "it", "for", "with",
              "on", "this", "that")

# Elements dropped together with their content when cleaning question HTML.
DROPPED_ELEMENTS = ("code", "blockquote")

# A token of question text: a maximal run of letters, digits and _ # + . -
QUESTION_TOKEN = r"[\p{L}\p{N}_#+.\-]+"
# A token of essay text: a run of two or more letters, digits or _.
ESSAY_TOKEN = r"[\p{L}\p{N}_]{2,}"


# A named, decimal or hexadecimal entity.
HTML_ENTITY = r"&(?:[A-Za-z][A-Za-z0-9]*|#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6});"


def decode_entities(text: Column) -> Column:
    """``text`` with each entity decoded once, so ``&amp;lt;`` reads ``&lt;``.

    Unknown names and numbers beyond Unicode stay as they are; a no-break space
    becomes a space.
    """
    names = F.from_json(F.lit(json.dumps({k: v for k, v in html5.items() if k[-1] == ";"})), "map<string,string>")

    def character(entity: Column) -> Column:
        code = F.when(entity.rlike("^&#[xX]"), F.conv(F.regexp_extract(entity, "[0-9A-Fa-f]+", 0), 16, 10)).when(
            entity.startswith("&#"), F.regexp_extract(entity, "[0-9]+", 0)).cast("long")
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        numbered = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, code)), 8, "0")), "UTF-32")
        named = F.try_element_at(names, F.substring(entity, F.lit(2), F.length(entity) - 1))
        return F.translate(F.coalesce(numbered, named, entity), "\u00a0", " ")

    entities = F.regexp_extract_all(text, F.lit(HTML_ENTITY), 0)
    pieces = F.zip_with(F.split(text, HTML_ENTITY, -1), F.transform(entities, character),
                        lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return F.when(text.rlike(HTML_ENTITY), F.array_join(pieces, "")).otherwise(text)


def strip_html(html: Column, drop: tuple[str, ...] = DROPPED_ELEMENTS) -> Column:
    """Plain text of an HTML fragment.

    Removes each ``drop`` element with its content, then every other tag,
    decodes all entities, collapses white space runs
    and trims.  Every step is a deterministic built-in expression, so the
    cleaning stays inside generated code and a recomputed partition gives the
    same text.
    """
    text = F.coalesce(html, F.lit(""))
    for name in drop:
        text = F.regexp_replace(text, rf"(?is)<{name}\b[^>]*>.*?</{name}\s*>", "")
    text = F.regexp_replace(text, r"<[A-Za-z/!?][^>]*>", "")
    return F.trim(F.regexp_replace(decode_entities(text), r"\s+", " "))


def word_tokens(text: Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """Lower-case tokens with trailing dots removed, holding a letter a-z, minus stop words."""
    raw = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(QUESTION_TOKEN), 0)
    trimmed = F.transform(raw, lambda t: F.regexp_replace(t, r"\.+$", ""))
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else None

    def keep(t: Column) -> Column:
        ok = t.rlike("[a-z]")
        return ok & ~F.array_contains(stops, t) if stops is not None else ok

    return F.filter(trimmed, keep)


def essay_tokens(text: Column) -> Column:
    """Lower-case runs of two or more word characters (NULL reads as empty)."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(ESSAY_TOKEN), 0)


def split_tags(tags: Column) -> Column:
    """Tags split on runs of white space, empty pieces dropped; NULL stays NULL."""
    return F.when(tags.isNull(), F.lit(None)).otherwise(
        F.filter(F.split(tags, r"\s+"), lambda t: t != ""))


def raw_tokens(text: Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """White-space tokens with case and markup kept, exact stop words removed."""
    pieces = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda t: t != "")
    stops = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(pieces, lambda t: ~F.array_contains(stops, t))
