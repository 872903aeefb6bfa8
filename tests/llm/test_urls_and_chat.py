from salescope.llm import chat, urls


def plain_verdict(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
        rest = rest[cut:]
        path = rest[: min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, default)))


def test_urls_match_trying_every_rule(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
             ("a.org", "", "block"), ("a.org", "/x", "allow")] + [(f"h{i}.io", f"/p{i % 7}", "block") for i in range(500)]
    made = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/a?b", "http://x.example.com/en/", "http://example.com/en", "ftp://É.com/x",
            "http://notexample.com/en/", "http://b.net/es/?q=http://c.com/", "http://a.org", "http://b.a.org/xy#z", "http://a.org?x/y", "x://com", "x://.com/",
            "http://h7.io/p0", "http://h8.io/p0", "http://h8.io/p1/z", "http://a.org:80/x", "http://example.com/en/"] * 2
    table = spark.createDataFrame([(i, u, "own") for i, u in enumerate(made)], "page_id bigint, url string, host string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in urls.judge(table, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert got == {i: plain_verdict(u, rules) for i, u in enumerate(made)}
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in urls.judge(table, none, default="block").collect()} == {"block"}


def test_pages_that_share_a_rule_or_have_none(spark):
    # made-up pages: a third under one rule, a third under none, a third without a URL
    kinds = [("http://shop.a.org/x/1", "block"), ("http://b.net/", "allow"), (None, "allow")]
    table = spark.createDataFrame([(i, kinds[i % 3][0]) for i in range(3000)], "page_id bigint, url string")
    rules = spark.createDataFrame([("a.org", "/x", "block"), ("c.org", "/", "block")], "host string, path string, verdict string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        got = urls.judge(table, rules).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert {r.page_id: r.verdict for r in got} == {i: kinds[i % 3][1] for i in range(3000)} and len(got) == 3000


def test_only_maximal_conversations_stay(spark):
    # Made-up chat turns: the same talk logged after each turn, branches, repeats and odd rows.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "bye <|end|>")]
    logged = {1: talk[:1], 2: talk[:2], 3: talk, 4: talk, 5: [*talk[:2], ("user", "other")], 6: talk[1:], 7: [("assistant", "hi")]}
    rows = [(c, n, *turn) for c, turns in logged.items() for n, turn in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "lost"), (8, None, "user", "x"), (8, 0, "user", "y"), (8, 0, "user", "y2")]
    got = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert set(got) == {3, 5, 6, 7, 8} and [got[i].n_turns for i in (3, 5, 6, 8)] == [4, 3, 3, 3]
    assert got[3].text.startswith("<|user|>\nhi\n<|end|>\n<|assistant|>\nhello\n<|end|>\n") and got[3].text.count("<|end|>") == 4
    assert got[8].text.startswith("<|user|>\nx\n")
