import random
import re

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import assert_preserves_extra_columns, make_docs_df
from txrisk.llm.url_filter import RULES_SCHEMA, classify_urls

PAGES_SCHEMA = "url string"


def lower(text):
    return text.encode().lower().decode()


def brute_force(url, rules, default):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower(host)
    matching_rules = [
        (
            len(domain + (path_prefix or "")),
            len(domain),
            verdict != "allow",
            lower(domain) + (path_prefix or ""),
        )
        for verdict, domain, path_prefix in rules
        if domain
        and f".{host}".endswith(f".{lower(domain)}")
        and path.startswith(path_prefix or "")
    ]
    *_, is_blocked, rule = max(matching_rules, default=(default == "block", None))
    return url, host, path, rule, "block" if is_blocked else "allow"


@pytest.mark.parametrize(
    ("default", "max_rule_bytes"), [("allow", 1 << 20), ("block", 150)]
)
def test_verdicts_match_brute_force(spark, default, max_rule_bytes):
    # All hostnames are synthetic.
    rng = random.Random(14)

    def make_host():
        return ".".join(
            [
                *rng.choices(["a", "ba", "B"], k=rng.randrange(3)),
                rng.choice(["test", "invalid"]),
            ]
        )

    def make_path(length):
        return "".join(["/", *rng.choices("/xX1", k=length)])[
            : rng.randrange(length + 2)
        ]

    rules = [
        (rng.choice(["allow", "block"]), make_host(), make_path(3)) for _ in range(50)
    ]
    rules += [
        rules[0],
        (None, "É.test", None),
        ("allow", None, "/"),
        ("allow", "tie", "/"),
        ("block", "tie", "/"),
    ]
    urls = [
        f"http://{make_host()}{make_path(5)}{rng.choice(['', '?q=/x', '#/x?'])}"
        for _ in range(400)
    ]
    urls += [
        None,
        "",
        "a.test/x",
        "://",
        "x://É.TEST",
        "s://tie/",
        "s://tie/",
        "s://tie",
        "s://u@a.test:80/x\n/y",
    ]
    urls += ["s://other/?to=s://a.test/", f"s://{'a.' * 20_000}test{'/x' * 20_000}"]

    classified_df = classify_urls(
        make_docs_df(spark, zip(urls), PAGES_SCHEMA),
        make_docs_df(spark, rules, RULES_SCHEMA),
        default,
        max_rule_bytes,
    )
    assert_same_rows(classified_df, [brute_force(url, rules, default) for url in urls])


def test_handles_empty_input_and_preserves_extra_columns(spark):
    pages_df = make_docs_df(spark, [("s://a.test/x",), (None,)], PAGES_SCHEMA)
    rules_df = make_docs_df(spark, [("block", "test", "/")], RULES_SCHEMA)
    assert_same_rows(
        classify_urls(pages_df, rules_df.limit(0)).select("rule", "verdict"),
        [(None, "allow")] * 2,
    )
    assert classify_urls(pages_df.limit(0), rules_df).count() == 0
    assert_preserves_extra_columns(
        lambda df: classify_urls(df, rules_df.selectExpr("*", "1 AS blocks")), pages_df
    )
