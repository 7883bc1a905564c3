import random
import re

from pyspark.sql.functions import col, format_string, when

from loadwright.frames import create_small_dataframe
from loadwright.llm.urls import (
    ALLOW,
    BLOCK,
    canonicalize_url,
    classify_urls,
    create_rules_df,
)
from tests.support import assert_same_rows, evaluate, get_physical_plan

RULES = [
    (ALLOW, "test", "/"),
    (BLOCK, "Site.test", "/es/"),
    (ALLOW, "site.test", "/es/open"),
    (ALLOW, "tie.example", "/a"),
    (BLOCK, "tie.example", "/a"),
    (BLOCK, "bare.example", None),
    (BLOCK, None, "/"),
    (None, "example", "/"),
]
URL_CASES = [
    (
        "http://WWW.Site.TEST/es/1?x=/#y",
        "www.site.test",
        "/es/1",
        "site.test/es/",
        BLOCK,
    ),
    (
        "https://site.test/es/opening",
        "site.test",
        "/es/opening",
        "site.test/es/open",
        ALLOW,
    ),
    ("https://site.test/ES/1", "site.test", "/ES/1", "test/", ALLOW),
    ("https://mysite.test/es/1", "mysite.test", "/es/1", "test/", ALLOW),
    ("https://site.test?/es/", "site.test", "", None, ALLOW),
    ("https://site.test:8080/es/", "site.test:8080", "/es/", None, ALLOW),
    ("https://É.example/?u=a://site.test/es/", "É.example", "/", None, ALLOW),
    ("https://tie.example/a", "tie.example", "/a", "tie.example/a", BLOCK),
    ("https://m.bare.example", "m.bare.example", "", "bare.example", BLOCK),
    (
        "x://site.test" + "/es/" * 50_000,
        "site.test",
        "/es/" * 50_000,
        "site.test/es/",
        BLOCK,
    ),
    ("site.test/es/1", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_applies_longest_matching_rule_and_preserves_duplicates(spark):
    pages_df = create_small_dataframe(
        spark, [(row[0], "old") for row in URL_CASES * 2], "url string, host string"
    )
    classified_df = classify_urls(pages_df, create_rules_df(spark, RULES))
    assert classified_df.columns == ["url", "host", "path", "rule", "verdict"]
    assert_same_rows(classified_df, URL_CASES * 2)
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(classified_df))


def test_equivalent_urls_have_same_canonical_form(spark):
    url_variants = [
        "http://a.test/p?a=1&b=2",
        "HTTPS://reader@WWW.A.test.:443/p/?b=2&utm_source=feed&a=1#top",
    ]
    actual = evaluate(
        spark, canonicalize_url(col("x")), "string", [*url_variants, "x://a.test/", "a"]
    )
    assert actual == ["a.test/p?a=1&b=2", "a.test/p?a=1&b=2", "a.test", None]


def test_exact_join_removes_false_positives_with_skewed_urls(spark, as_if_large):
    skewed_key = when(col("id") < 1000, 10).otherwise(col("id"))
    pages_df = spark.range(3000).select(
        skewed_key.alias("key"),
        format_string("https://www.a.example/%d#top", skewed_key).alias("url"),
    )
    blocklist_df = spark.range(0, 3000, 10).select(
        format_string("http://a.example/%d", "id")
    )
    rules_df = create_rules_df(spark, [(ALLOW, "a.example", "/29")])
    classified_df = classify_urls(
        pages_df, rules_df, blocklist_df.toDF("url"), bits_per_key=1
    )
    blocked_keys = [10] * 1000 + list(range(1000, 2900, 10))
    assert_same_rows(
        classified_df.where("verdict = 'block'").select("key"), zip(blocked_keys)
    )


def test_large_random_rule_set_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 8)))
        return host, "/" + "p" * rng.randrange(200) + rng.choice(["", "q"])

    def classify_brute_force(host, path):
        matching_rules = [
            (len(domain + path_prefix), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, ALLOW, None))
        return f"x://{host}{path}", host, path, rule, verdict

    rules = [
        (rng.choice([ALLOW, BLOCK]), *generate_host_and_path()) for _ in range(2000)
    ]
    expected = [classify_brute_force(*generate_host_and_path()) for _ in range(500)]
    pages_df = create_small_dataframe(
        spark, [row[:1] for row in expected], "url string"
    )
    rules_df = create_small_dataframe(
        spark, rules, "verdict string, host string, path string"
    )
    assert_same_rows(classify_urls(pages_df, rules_df), expected)


def test_handles_empty_pages_or_rules(spark):
    pages_df = create_small_dataframe(spark, [("x://a/b",)], "url string")
    assert classify_urls(pages_df.limit(0), create_rules_df(spark, RULES)).isEmpty()
    classified_df = classify_urls(pages_df, create_rules_df(spark, []))
    assert_same_rows(classified_df, [("x://a/b", "a", "/b", None, ALLOW)])
