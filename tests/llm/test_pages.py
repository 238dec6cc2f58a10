import random

from quarry.llm.html_extraction import main_texts, text_blocks
from quarry.llm.url_filter import LANGUAGE_RULES, RuleTrie, host_and_path, judged_urls


def test_urls(spark):
    urls = {
        "http://Example.org/es/1": ("block", "example.org/es/"), "https://a.example.org/en/12?q#x": ("block", "example.org/en/1"),
        "https://a.example.org/en/2": ("allow", "org/"), "http://x.com/fr/": ("allow", "com/fr/"),
        "http://x.com/de/a": ("block", "com/de/"), "http://x.com/de": ("allow", None), "http://b.org": ("allow", None),
        "example.org/es/": ("allow", None), "": ("allow", None), None: ("allow", None), "http://notexample.org/es/": ("allow", "org/"),
    }
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r["url"]: (r["verdict"], r["rule"]) for r in judged_urls(pages, LANGUAGE_RULES).collect()}
    assert found == urls
    assert judged_urls(pages, ()).filter("verdict = 'allow' and rule is null").count() == len(urls)
    assert host_and_path("x://H?/a") == ("h", "")


def test_longest_path_and_block_win():
    trie = RuleTrie([("allow", "a.com/x/y"), ("block", "a.com/x/"), ("block", "b.com/"), ("allow", "b.com/")])
    assert trie.match("a.com", "/x/yz")[3] == "a.com/x/y"
    assert trie.match("a.com", "/x/z")[3] == "a.com/x/"
    assert trie.match("b.com", "/")[2] == "block"


def test_random_rules_equal_trying_each(spark):
    rng = random.Random(3)

    def path(n):
        return "/" + "".join(rng.choices("ab/", k=n))

    rules = list({rule: (rng.choice(["allow", "block"]), rule) for rule in (
        rng.choice(["", "a.com", "b.a.com", "com"]) + path(rng.randint(0, 5)) for _ in range(300))}.values())
    urls = [f"http://{rng.choice(['a.com', 'c.b.a.com', 'ba.com', 'x.org'])}{path(rng.randint(0, 8))}" for _ in range(400)]

    def best(url):
        host, where = host_and_path(url)
        fits = [(len(h.split(".")) if h else 0, len(p), verdict, rule) for verdict, rule in rules
                for h, p in [(rule.partition("/")[0], "/" + rule.partition("/")[2])]
                if ("." + host).endswith("." + h if h else "") and where.startswith(p)]
        return max(fits)[2:] if fits else ("allow", None)

    pages = spark.createDataFrame([(u, "kept") for u in urls], "url string, fit string")
    rows = judged_urls(pages, rules).collect()
    assert [(r["verdict"], r["rule"]) for r in rows] == [best(r["url"]) for r in rows]
    assert {r["fit"] for r in rows} == {"kept"}


def test_many_rules_on_one_host():
    trie = RuleTrie([("block", f"a.com/{k:05d}") for k in range(50_000)])
    assert trie.match("a.com", "/04711x")[3] == "a.com/04711"
    assert len(trie.hosts[0]["com"][0]["a"][1][0][""][2]) == 1


# Made-up pages.
ARTICLE = """<html><head><title>t</title><script>"</p>"</script></head><body><nav><a>Menu</a></nav><div class="ad">Buy</div>
<article><h1>A &amp; B</h1><p>one <b>two</b>&nbsp; three<br>four<p>five<aside>no</aside><div id="comments"><div>x</div>y</div>
<form>z</form></article><footer>&copy; me</footer></body></html>"""


def test_named_main_part():
    assert text_blocks(ARTICLE) == (True, ["A & B", "one two three four", "five"])
    assert text_blocks("<article><p>cut &amp") == (True, ["cut &"])
    assert text_blocks(None) == (False, [])


def test_skipped_elements_end_without_end_tags():
    assert text_blocks("<html><head><title>t</title><body><p>text") == (False, ["text"])
    assert text_blocks("<head><meta name=a><title>t</title>text") == (False, ["text"])
    assert text_blocks("<ul><li class=menu>a<li>b</ul><ul><li class=menu>c</ul>d") == (False, ["b", "d"])
    assert text_blocks("<p class=ad>a<p>b<table><tr><td class=ad>c<td>d</table>e") == (False, ["b", "d", "e"])


def test_wrappers_of_the_main_part_stay():
    page = '<div class="no-sidebar">x<nav>y</nav><div><article>a<div class="comments"><article>z</article></div>b</article></div></div>'
    assert text_blocks(page) == (True, ["a", "b"])


def test_repeated_runs_of_a_host_go(spark):
    line = "this host says the same thing on every page"
    html = "<div>{}</div><p>text number {} stands only here and nowhere else at all</p>"
    rows = [(k, f"http://a.com/{k}", html.format(line, " ".join([str(k)] * 6))) for k in range(3)]
    rows += [(7, "http://b.com/", f"<p>{line}</p>"), (8, "http://a.com/x", None), (9, None, ""), (7, "http://b.com/", f"<p>{line}</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = [(r["page_id"], r["text"], r["n_chars"]) for r in main_texts(pages).collect()]
    texts = {k: t for k, t, _ in found}
    assert len(found) == 7 and all(len(t) == n for _, t, n in found)
    assert texts[7] == line and texts[8] == texts[9] == ""
    assert all("same thing" not in texts[k] and str(k) in texts[k] for k in range(3))


def test_stored_twice_and_common_phrases_stay(spark):
    # Made-up pages: one stored under two addresses, and others that share a phrase of eight words.
    phrase = "at the end of the day it is"
    html = ["<p>this page is stored under two addresses of a host</p>"] * 2 + [f"<p>{phrase} number {k}</p>" for k in range(3)]
    pages = spark.createDataFrame([(k, f"http://a.com/{k}", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in main_texts(pages).collect()} == {k: h[3:-4] for k, h in enumerate(html)}


def test_one_story_with_two_footers_stays(spark):
    # Made-up pages: a story stored twice, and others of the host that share a long notice.
    story = [f"paragraph {k} of the story tells what happened on that day" * (k + 1) for k in range(3)]
    notice = "this notice is longer than most of the articles that stand beside it on all pages of the host " * 3
    bodies = [[*story, "first footer"], [*story, "another last line"], *([f"only page {k} says this in a few words"] for k in range(6))]
    rows = [(k, f"http://a.com/{k}", "".join(f"<p>{b}</p>" for b in [notice, *blocks])) for k, blocks in enumerate(bodies)]
    rows += [(20 + k, "http://two.com/", "".join(f"<p>{b}</p>" for b in [*story, f"footer {k}"])) for k in range(2)]
    found = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: "\n\n".join(blocks) for k, blocks in enumerate(bodies)} | {
        20 + k: "\n\n".join([*story, f"footer {k}"]) for k in range(2)}
