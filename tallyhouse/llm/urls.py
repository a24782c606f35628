"""URL allowlist and blocklist matching, using a trie of reversed host labels and path segments.

The rules are configuration and do not grow with the corpus, so the trie is broadcast. A lookup
traverses the URL's labels and segments, regardless of the number of rules. There is no shuffle,
so very common hosts do not cause skew.
"""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, regexp_extract, translate

from tallyhouse.llm.batches import values_of
from tallyhouse.llm.frames import sanitize_text

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)
_MATCH_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})

# A node holds its children, keyed ".label" or "/segment", and its terminal rules. A rule's last
# segment is prefix-matched, so rules are indexed by that segment's length and then its text.
# Entries sort by precedence: (rule length, is block rule, host length, rule).
_RuleEntry = tuple[int, bool, int, str]
_Node = tuple[dict[str, "_Node"], dict[int, dict[str, _RuleEntry]]]


def apply_url_rules(
    pages: DataFrame,
    allowlist: Iterable[str],
    blocklist: Iterable[str],
    default: str = ALLOW,
) -> DataFrame:
    """Add or overwrite ``host``, ``path``, ``rule`` and ``verdict`` columns based on ``url``.

    A rule is a host and a path prefix, such as ``org/`` or ``example.org/en/1``. It matches URLs
    on that host or its subdomains whose path starts with the prefix. The longest match takes
    precedence; ties go to block rules, then to the longer host.

    If no rule matches, ``rule`` is null and the lookup is retried without the host's userinfo,
    port and trailing dot, so these cannot bypass a block. If that also fails, the verdict is
    ``default``. A URL that is null or has no ``://`` has an empty host and path. Rows are
    evaluated independently.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"the default verdict must be {ALLOW} or {BLOCK}, not {default}"
        )
    trie = pages.sparkSession.sparkContext.broadcast(_build_trie(allowlist, blocklist))

    @arrow_udf("rule string, verdict string")
    def find_best_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(values_of(hosts), values_of(paths))
        return pa.array(
            [_resolve_verdict(trie.value, host, path, default) for host, path in urls],
            _MATCH_TYPE,
        )

    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    match = find_best_rule("host", "path")
    return pages.withColumns(
        {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    ).withColumns({"rule": match["rule"], "verdict": match["verdict"]})


def _build_trie(allowlist: Iterable[str], blocklist: Iterable[str]) -> _Node:
    root: _Node = ({}, {})
    # Insert block rules last so they overwrite identical allow rules.
    for is_block, rules in ((False, allowlist), (True, blocklist)):
        for rule in rules:
            host, slash, rest = rule.partition("/")
            host, path = host.translate(_LOWER_CASE), slash + rest
            if not host:
                raise ValueError(f"the rule {rule!r} names no host")
            *segments, prefix = path.split("/")
            host_keys = [f".{label}" for label in reversed(host.split("."))]
            node = root
            for key in host_keys + [f"/{segment}" for segment in segments]:
                node = node[0].setdefault(key, ({}, {}))
            node[1].setdefault(len(prefix), {})[prefix] = (
                len(rule),
                is_block,
                len(host),
                host + path,
            )
    return root


def _resolve_verdict(
    trie: _Node, host: str, path: str, default: str
) -> tuple[str | None, str]:
    bare_host = host.rpartition("@")[2].partition(":")[0].removesuffix(".")
    for candidate_host in dict.fromkeys((host, bare_host)):
        if best_match := max(
            _iter_matching_rules(trie, candidate_host, path), default=None
        ):
            _, is_block, _, rule = best_match
            return rule if candidate_host == host else None, (
                BLOCK if is_block else ALLOW
            )
    return None, default


def _iter_matching_rules(trie: _Node, host: str, path: str) -> Iterator[_RuleEntry]:
    """Yield matching rules, traversing host labels right to left and the path under each label."""
    segments = path.split("/")
    host_node = trie
    for label in reversed(host.split(".")):
        if not (host_node := host_node[0].get(f".{label}")):
            return
        children, terminal_rules = host_node
        for segment in segments:
            for length, rules in terminal_rules.items():
                if entry := rules.get(segment[:length]):
                    yield entry
            if f"/{segment}" not in children:
                break
            children, terminal_rules = children[f"/{segment}"]
