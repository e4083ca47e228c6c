import random
import re

import pytest

from txnrisk.llm import urls

URLS = [None, "", "no scheme", "http://", "http://com", "http://com/", "HTTPS://WWW.Example.COM/en/x?q=/fr/#y", "http://example.com/en/", "http://example.com/EN/",
        "http://m.example.com/en/a", "http://notexample.com/en/a", "http://a.net/es/x", "http://net/fr/", "http://a.net?x=/es/", "http://a.net#/es/",
        "http://a.net/esx", "ftp://x.y.z.net/fr/" + "long/" * 3000, "http://" + "a." * 500 + "com/en/", "a\nb://c.com/x", "http://x://com/", "http://a.com:80/en/",
        "http://a.net/es/x", "http://É.com/ü"]


def plain(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h), len(p), v, h + p) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[:1:-1] if fits else (None, "allow")))


def tables(spark, folder, found):
    spark.createDataFrame([(i, u, "x") for i, u in enumerate(found)] * 2, "page_id long, url string, host string").write.parquet(f"{folder}/pages.parquet")
    return str(folder)


@pytest.mark.parametrize("rules", [urls.RULES, (("block", "com", ""), ("allow", "a.com", "/x"), ("block", "b.a.com", "/"), ("allow", "com", ""))])
def test_verdicts_equal_rule_by_rule(spark, tmp_path, rules):
    rng = random.Random(5)
    found = URLS + [f"http://{'.'.join(rng.choices(['a', 'b', 'com', 'net', 'example', 'www'], k=3))}/{rng.choice(['en/', 'es/', 'x', ''])}" for _ in range(200)]
    got = urls.filtered_pages(spark, tables(spark, tmp_path, found), rules).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, *plain(u, rules))) for i, u in enumerate(found) for _ in range(2))


def test_no_pages_and_no_rules(spark, tmp_path):
    assert urls.filtered_pages(spark, tables(spark, tmp_path / "a", URLS), ()).where("verdict = 'allow' and rule is null").count() == 2 * len(URLS)
    assert urls.filtered_pages(spark, tables(spark, tmp_path / "b", [])).count() == 0
