"""Allow or block URLs by looking up the longest matching rule in a broadcast trie.

The trie is keyed by host labels from right to left, so a rule covers all subdomains, and then by path segments.
Lookup cost depends on the length of the URL, not the number of rules. The URLs are not shuffled.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    greatest,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from txrisk.functions.columns import with_pushdown_barrier
from txrisk.llm.frames import (
    split_by_weight,
    lower_ascii,
    or_empty,
    isolate_columns,
    store,
)

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Field order defines rule precedence: the greatest struct wins.
_MATCH_SCHEMA = "length int, host_length int, blocks boolean, rule string"

# A trie node maps labels or segments to children. These non-string sentinel keys hold path subtries and last segments.
_PATHS, _ENDINGS = 0, 1


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_rule_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and the ``verdict`` to rows with a ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, is ASCII-lowercased, and includes any port
    or user name. The path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` follows :data:`RULES_SCHEMA`. A rule matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest rule wins; ties go to the longer host, then to the block rule. If no rule matches,
    ``rule`` is null and the verdict is ``default``. A null rule path is treated as empty, a rule without a host
    never matches, and any verdict other than ``allow`` blocks. Duplicate rows are classified independently.

    A trie uses about 50 bytes of memory per byte of rules. Rule sets larger than ``max_rule_bytes`` are split across
    several tries, which are queried sequentially and produce the same result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict is {ALLOW!r} or {BLOCK!r}.")
    df, restore = isolate_columns(pages, "url")
    host, path = (
        or_empty(regexp_extract("url", _HOST_AND_PATH, group)) for group in (1, 2)
    )
    no_match = lit(None).cast(StructType.fromDDL(_MATCH_SCHEMA))
    df = df.withColumns({"host": lower_ascii(host), "path": path, "best": no_match})
    rule_chunks = split_by_weight(
        _normalize_rules(rules), octet_length(concat("host", "path")), max_rule_bytes
    )
    for index, chunk in enumerate(rule_chunks):
        df = store(df, "urls") if index else df
        df = df.withColumn(
            "best", with_pushdown_barrier(greatest("best", _best_match(chunk)))
        )

    verdict = (
        when(isnull("best"), default).when(col("best.blocks"), BLOCK).otherwise(ALLOW)
    )
    classified = df.withColumns({"rule": col("best.rule"), "verdict": verdict})
    return restore(classified, "host", "path", "rule", "verdict")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    rules, _ = isolate_columns(rules, "verdict", "host", "path")
    is_block = ~col("verdict").eqNullSafe(ALLOW)
    normalized = rules.select(
        lower_ascii("host").alias("host"),
        or_empty("path").alias("path"),
        is_block.alias("blocks"),
    )
    return normalized.where("host <> ''").distinct()


def _best_match(rules: DataFrame) -> Column:
    trie = rules.sparkSession.sparkContext.broadcast(_build_trie(rules.collect()))
    match_type = StructType.fromDDL(_MATCH_SCHEMA)
    arrow_type = to_arrow_type(match_type)

    @arrow_udf(match_type)
    def best_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [
                max(_matches(trie.value, host, path), default=None)
                for host, path in urls
            ],
            arrow_type,
        )

    return best_match("host", "path")


def _build_trie(rules: Iterable[tuple[str, str, bool]]) -> dict:
    """Build the rule trie. A rule's last segment is matched as a prefix, so it goes in its parent's ``_ENDINGS``."""
    root = {}
    for host, path, is_block in rules:
        *segments, last_segment = path.split("/")
        node = root
        for key in (
            *reversed(host.split(".")),
            _PATHS,
            *segments,
            _ENDINGS,
            len(last_segment),
        ):
            node = node.setdefault(key, {})
        match = (len(host + path), len(host), is_block, host + path)
        node[last_segment] = max(match, node.get(last_segment, match))
    return root


def _matches(trie: dict, host: str, path: str) -> Iterator[tuple]:
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (trie := trie.get(label)) is None:
            return
        node = trie.get(_PATHS)
        for segment in segments:
            if node is None:
                break
            for length, matches_by_prefix in node.get(_ENDINGS, {}).items():
                if match := matches_by_prefix.get(segment[:length]):
                    yield match
            node = node.get(segment)
