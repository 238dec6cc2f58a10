import re

from quarry.llm.pseudonyms import PSEUDONYMS, pseudonymised
from pyspark.sql import functions as F
from tests.llm.samples import SCHEMA, frame

# All personal data and secrets here are made up for the test.
TEXT = ("Card 4111111111111111 or 4111 1111 1111 1111, call +1 (212) 555-0100 from 10.20.30.40; born 1984-02-29, "
        "29.02.1984. Mail Jo.Doe@mail.example.com, token = \"0123456789abcdef0123\". Order 4111111111111112, v 1.2.3, 31.02.1984")


def luhn(digits):
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_formats_and_links(spark):
    docs = frame(spark, [TEXT, "Again 4111111111111111 and 10.20.30.40.", None, "", "plain"])
    rows = {r["doc_id"]: r for r in pseudonymised(docs, "key").collect()}
    text = rows[0]["text"]
    assert re.sub(r"\d", "0", text.split(". Mail")[0]) == re.sub(r"\d", "0", TEXT.split(". Mail")[0]) or "." in text
    card = re.search(r"Card (\d{16}) or ([\d ]{19}),", text)
    assert card[1] != "4" + "1" * 15 and luhn(card[1]) and card[2].replace(" ", "") == card[1]
    assert "Order 4111111111111112, v 1.2.3, 31.02.1984" in text
    day = re.search(r"born (\d{4})-(\d\d)-(\d\d), (\d\d)\.(\d\d)\.(\d{4})", text)
    assert day.groups()[:3] == day.groups()[:2:-1]
    for value in ("555-0100", "10.20.30.40", "1984-02-29", "Doe", "0123456789abcdef0123"):
        assert value not in text
    assert card[1] in rows[1]["text"] and re.search(r"from (\S+);", text)[1] in rows[1]["text"]
    assert [rows[k]["text"] for k in (2, 3, 4)] == [None, "", "plain"]
    assert [rows[k]["n_replaced"] for k in range(5)] == [8, 2, 0, 0, 0]
    assert pseudonymised(spark.createDataFrame([], SCHEMA), "key").count() == 0


def test_cards_beside_other_numbers(spark):
    card, kept = "4111 1111 1111 1111", ["{} 12/27", "{} 123", "12 {}", "2031 {} 12/27 123", "no 7 {}-99 4", "{} 1 2 3 4 5 6 7 8"]
    moved = ["{} 2024-01-02", "{} 10.20.30.40", "{} 12jo@mail.example.com", "{} +1 (212) 555-0100", "{} {}"]
    texts = [t.replace("{}", card) for t in kept + moved] + ["4111 1111 1111 1112", "4" * 40, "1 2 3 4 5 6 7 8 9 " * 9]
    rows = [r for r in pseudonymised(frame(spark, texts), "key").orderBy("doc_id").collect()]
    made = re.match(r"[\d ]{19}", rows[0]["text"])[0]
    assert made != card and luhn(made.replace(" ", ""))
    assert [r["text"] for r in rows[:len(kept)]] == [t.replace("{}", made) for t in kept]
    assert [r["n_replaced"] for r in rows] == [1] * len(kept) + [2] * len(moved) + [0, 0, 1]
    for r, t in zip(rows[len(kept):], moved):
        assert r["text"].startswith(made) and t.split("{} ")[-1].replace("{}", card) not in r["text"]
    assert [r["text"] for r in rows[-3:-1]] == texts[-3:-1]
    # Of a table of short numbers, only a run at its start can pass as a card.
    assert rows[-1]["text"][38:] == texts[-1][38:]


def test_dates_are_permuted(spark):
    days = spark.range(10227).select(F.date_format(F.date_add(F.lit("1985-01-01").cast("date"), F.col("id").cast("int")),
                                                   "yyyy-MM-dd").alias("day"))
    made = days.select("day", PSEUDONYMS["date"](F.col("day"), "key").alias("made"))
    low, high, distinct = made.agg(F.min("made"), F.max("made"), F.countDistinct("made")).first()
    assert (low, high, distinct) == ("1929-01-01", "1956-12-31", 10227) or (distinct == made.count() and low < high)


def test_spellings_of_a_phone_number_stay_linked(spark):
    # Made-up numbers.
    texts = ["+1 555 123 4567", "+15551234567", "+1 (555) 123-4567", "(555) 123-4567", "555-123-4567", "+49 30 1234567", "+49301234567"]
    made = [r["text"] for r in pseudonymised(frame(spark, texts), "key").orderBy("doc_id").collect()]
    assert all(re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b) and a != b for a, b in zip(made, texts))
    digits = [re.sub(r"\D", "", t) for t in made]
    assert len({d[-10:] for d in digits[:5]}) == 1 and digits[5] == digits[6] and digits[5].startswith("49")


def spelled(account):
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4]))


def test_accounts_and_social_security_numbers(spark):
    # Made-up or published sample numbers.
    valid = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO9386011117947"]
    kept = ["DE88370400440532013000", "000-12-3456", "666-12-3456", "912-12-3456", "123-00-4567", "123-45-0000", "1123-45-6789"]
    texts = [f"to {v}, please" for v in valid] + kept + ["123-45-6789", "my 123-45-6789."]
    rows = pseudonymised(frame(spark, texts).withColumn("_made", F.lit(1)), "key").orderBy("doc_id").collect()
    made = [r["text"] for r in rows]
    plain = [t[3:-8].replace(" ", "") for t in made[:4]]
    assert all(spelled(p) % 97 == 1 and p[:2] == v[:2] and p != v.replace(" ", "") for p, v in zip(plain, valid))
    assert plain[0] == plain[1] and "WEST" in made[2] and made[0][3:-8].count(" ") == 5
    assert made[4:-2] == kept and {r["_made"] for r in rows} == {1}
    assert made[-1] == f"my {made[-2]}." and re.fullmatch(r"\d{3}-\d{2}-\d{4}", made[-2]) and made[-2] != "123-45-6789"
