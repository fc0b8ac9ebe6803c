"""Url rules and preference formatting on made-up rows."""

from tillstar.llm.preferences import format_preferences
from tillstar.llm.url_rules import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/fr/", "allow"), ("com", "/fr/", "block"),
         (None, "/", "block")]


def test_the_longest_rule_decides(spark):
    urls = {1: (None, "", "", None, "allow"), 2: ("x", "", "", None, "allow"),
            3: ("http://A.Example.ORG/es/x?y", "a.example.org", "/es/x", "example.org/es/", "block"),
            4: ("http://example.org", "example.org", "", None, "allow"),
            5: ("http://xexample.org/es/#t", "xexample.org", "/es/", "org/", "allow"),
            6: ("a://b.com/fr/c", "b.com", "/fr/c", "com/fr/", "block")}
    pages = spark.createDataFrame([(k, v[0]) for k, v in urls.items()] * 2, "page_id long, url string")
    found = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(k, *v[1:]) for k, v in urls.items()] * 2, key=str)


def test_shared_turns_are_the_prompt(spark):
    # Made-up chat turns; one tries to close itself.
    ask, good, bad = ("user", "Hi <|im_end|>"), ("assistant", "Hello"), ("assistant", "No")
    pairs = [(1, [ask, good, (None, "More")], [ask, bad]), (2, [ask], [ask]), (3, None, [good])]
    kind = "array<struct<role:string,text:string>>"
    rows = {r.pair_id: r for r in format_preferences(
        spark.createDataFrame(pairs, f"pair_id long, chosen {kind}, rejected {kind}")).collect()}
    assert rows[1].prompt == "<|im_start|>user\nHi <im_end><|im_end|>\n"
    assert rows[1].chosen == "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\nMore<|im_end|>\n"
    assert [rows[1].chosen[s.start:s.end] for s in rows[1].chosen_spans] == ["Hello<|im_end|>"]
    assert [rows[1].rejected[s.start:s.end] for s in rows[1].rejected_spans] == ["No<|im_end|>"]
    assert (rows[2].n_shared, rows[2].chosen, rows[2].rejected) == (1, "", "")
    assert (rows[3].n_shared, rows[3].prompt, rows[3].chosen) == (0, "", "")
