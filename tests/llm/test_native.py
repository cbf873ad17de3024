"""Quality rules, mixing, decontamination and URL rules against plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mlyard.llm import common, decontaminate, mixing, quality, urls
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def base_counts(text):
    w = WORD.findall(text or "")
    seen = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    covered = {i + k for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


# Texts made up for the test.
ODD_TEXTS = [None, "", " \t\n", "a b c d a b c d a b c d a b", "x", "same\nsame\n \n \nsame", "a b   c", "\U0001f600 ### |"]


def test_quality_counts_match_plain_python(spark):
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    docs = common.table(spark, data_dir("sf0.001"), "documents").select("doc_id", "text")
    for r in quality.judge(odd.unionByName(docs)).collect():
        q = r["quality"]
        want = base_counts(r["text"])
        assert tuple(q[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert q["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (q["base_failed"] and q["kept"])


def fill(sizes, weights, most=3):
    """Water-filling by repetition: cap, hand the excess on by weight, repeat."""
    total, capped = sum(sizes), set()
    while True:
        rest = total - sum(most * sizes[i] for i in capped)
        open_ = sum(w for i, w in enumerate(weights) if i not in capped)
        goal = [most * s if i in capped else rest * weights[i] / open_ for i, s in enumerate(sizes)]
        over = {i for i, g in enumerate(goal) if g > most * sizes[i] + 1e-9}
        if not over:
            return goal
        capped |= over


@pytest.mark.parametrize("sizes", [[10, 10, 10], [1, 1000, 5, 7, 300], [0, 0], [5], [1, 2, 3, 4000, 1, 1, 1]])
def test_targets_match_repeated_resharing(spark, sizes):
    rows = [(f"s{i}", n) for i, n in enumerate(sizes)]
    df = spark.createDataFrame(rows, "source string, source_size long").withColumn("weight", mixing.weight_by_order())
    got = [r["target"] for r in mixing.targets(df).orderBy("source").collect()]
    assert got == pytest.approx(fill(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))]))


def test_mix_comes_near_targets_and_repeats(spark):
    docs = common.table(spark, data_dir("sf0.01"), "documents").withColumn("source", F.when(F.col("source") != "src3", F.col("source")))
    sizes = mixing.word_counts(docs)
    once, again = (sorted(map(tuple, mixing.mix(x).collect()), key=str) for x in (sizes, sizes.repartition(7)))
    assert once == again and len(once) == docs.count()
    taken, goal, most = defaultdict(int), {}, defaultdict(int)
    for _, source, size, _, target, copies in once:
        taken[source] += size * copies
        goal[source] = target
        most[source] = max(most[source], size)
        assert 0 <= copies <= 3
    assert all(abs(taken[s] - goal[s]) <= most[s] / 2 + 1 for s in goal)


def contamination(text, items):
    w = PLAIN.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for key, item in items:
        v = PLAIN.findall((item or "").translate(LOWER))
        for i in range(max(1, len(v) - 9)) if v else ():
            part = v[i : i + 10]
            for j in range(len(w) - len(part) + 1):
                if w[j] == part[0] and w[j : j + len(part)] == part:
                    hit |= set(range(j, j + len(part)))
                    found.add(str(key))
    return len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def test_contamination_matches_plain_search(spark):
    items = [(1, "one two three four five six seven eight nine ten eleven"), (2, "Solo"), (10, "pair OF"), (3, None), (4, ""), (5, "one two three")]
    texts = [
        "x ONE two, three four five six seven eight nine ten y",
        "two three four five six seven eight nine ten",
        "one two three four five six seven eight nine ten eleven; one two three",
        "solo pair solo pair of",
        "École solo",
        "pair",
        None,
        "",
        "two three four five six seven eight nine ten eleven",
    ]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*texts, *texts])], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for r in decontaminate.mark(docs, bench).collect():
        _, n_hit, n_items, sha = contamination(r["text"], items)
        assert (r["n_hit"], len(r["items"])) == (n_hit, n_items), r
        assert hashlib.sha256(",".join(r["items"]).encode()).hexdigest() == sha
    assert decontaminate.mark(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.mark(docs.limit(0), bench).count() == 0


def test_contaminated_documents_of_the_tables(spark):
    folder = data_dir("sf0.01")
    items = [tuple(r) for r in common.table(spark, folder, "benchmark").select("item_id", "text").collect()]
    texts = {r["doc_id"]: r["text"] for r in common.table(spark, folder, "documents").collect()}
    rows = decontaminate.contaminated_documents(spark, folder).collect()
    assert len(rows) == len(texts)
    hits = [r for r in rows if r["contaminated"]]
    assert hits
    for r in hits + rows[:40]:
        assert tuple(r)[1:5] == contamination(texts[r["doc_id"]], items)


def test_url_rules_and_aliases(spark):
    rules = [("allow", "com/"), ("block", "a.com/x/"), ("block", "bad.org/"), ("allow", "ok.bad.org/")]
    links = [("http://a.com/x/1", "http://other.org/1"), ("http://other.org/1", "http://third.org/"), ("http://good.com/", "http://a.com/x/1")]
    want = {
        "http://A.com/x/1": ("a.com", "/x/1", "a.com/x/", "block"),
        "http://a.com/x/1": ("a.com", "/x/1", "a.com/x/", "block"),
        "http://xa.com/x/1": ("xa.com", "/x/1", "com/", "allow"),
        "http://third.org/": ("third.org", "/", None, "block"),
        "http://good.com/": ("good.com", "/", "com/", "allow"),
        "https://ok.bad.org/?q=://z": ("ok.bad.org", "/", "ok.bad.org/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "nothing": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u,) for u in [*want, "nothing", None]], "url string")
    edges = spark.createDataFrame(links, "a string, b string")
    got = {r["url"]: tuple(r)[1:] for r in urls.judge(df, edges, urls.rule_table(spark, rules)).collect()}
    assert got == want


def test_page_links(spark):
    # Pages made up for the test.
    rows = [
        ("http://www.a.org/p.html?utm_x=1#top", "<p>"),
        ("http://b.org/", '<link href="http://c.org/" rel="canonical">'),
        ("http://d.org/", "<meta http-equiv=refresh content='0; url=http://e.org/'>"),
        (None, None),
    ]
    got = {tuple(r) for r in urls.page_links(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert {("http://www.a.org/p.html?utm_x=1#top", "a.org/p"), ("http://b.org/", "http://c.org/"), ("http://d.org/", "http://e.org/")} <= got


def test_pages_are_searched_once_for_links(spark):
    link = '<link rel="canonical" href="https://a.com/x.html">'
    rows = [("https://b.com/", link), ("https://b.com/", link), (None, link.replace("/x", "/y")), (None, None), ("https://c.com/", None), ("", "")]
    found = urls.page_links(spark.createDataFrame(rows, "url string, html string"))
    assert found._jdf.queryExecution().sparkPlan().toString().count("Generate explode") == 1
    want = [("https://a.com/x.html", "a.com/x"), ("https://a.com/y.html", "a.com/y"), ("https://b.com/", "b.com"), ("https://b.com/", "https://a.com/x.html"), ("https://c.com/", "c.com")]
    assert sorted(map(tuple, found.collect())) == want


def test_links_lead_to_blocked_pages_that_were_not_crawled(spark):
    # Pages made up for the test.
    link = '<link rel="canonical" href="{}">'.format
    rows = [
        ("http://a.org/1", link("https://shop.net/es/1"), "block"),
        ("http://b.org/x/2", link("/"), "allow"),
        ("http://shop.net/es/3", link("/"), "block"),
        ("http://shop.net/", "", "block"),
        ("http://c.org/4", link("http://www.d.org/p/?utm_source=y"), "block"),  # d.org/p by another name
        ("https://d.org/p", link("//shop.net/fr/"), "block"),
        ("http://e.org/5", link("mailto:me"), "allow"),
    ]
    pages = spark.createDataFrame([r[:2] for r in rows], "url string, html string")
    got = {r["url"]: r["verdict"] for r in urls.judge(pages, urls.page_links(pages), urls.rule_table(spark)).collect()}
    assert got == {u: v for u, _, v in rows}


def test_links_are_resolved(spark):
    want = {"/": "http://a.org/", "c?d=/../e": "http://a.org/x/c?d=/../e", "../c/./d": "http://a.org/c/d", "../../..": "http://a.org/", "?q": "http://a.org/x/y?q", "//b.org": "http://b.org", "https://b.org/../c": "https://b.org/c", "#top": None, "javascript:x": None}
    made = spark.createDataFrame([(k, "http://a.org/x/y?z#w") for k in want], "link string, page string")
    assert {r[0]: r[1] for r in made.select("link", urls.resolved(F.col("link"), F.col("page"))).collect()} == want


def test_connected_components(spark):
    path = [(i, i + 1) for i in range(1, 60)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    edges = spark.createDataFrame([*path, *star, (5, 5), (7, 7), (2000, 2000), (3, 40)], "a long, b long")
    rows = common.connected(edges).collect()
    groups = defaultdict(set)
    for r in rows:
        groups[r["component"]].add(r["node"])
    assert sorted(map(sorted, groups.values())) == [list(range(1, 61)), [1000, *range(1001, 1050)]]
    assert common.connected(edges.limit(0)).count() == 0


def test_passage_in_a_very_long_text_with_clashing_columns(spark):
    passage = [f"q{i}" for i in range(12)]
    long = [f"w{i % 5000}" for i in range(400_000)]
    text = " ".join(long[:300_000] + passage + long[300_000:])
    docs = spark.createDataFrame([(1, text, "a", "b"), (2, text[: len(text) // 2], "c", "d")], "doc_id long, text string, k1 string, row string")
    bench = spark.createDataFrame([("b1", " ".join(passage))], "item_id string, text string")
    got = {r["doc_id"]: (r["k1"], r["row"], r["n_hit"], r["items"]) for r in decontaminate.mark(docs, bench).collect()}
    assert got == {1: ("a", "b", 12, ["b1"]), 2: ("c", "d", 0, [])}
