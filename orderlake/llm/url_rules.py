"""Judge URLs by allow and block rules with a sort-merge range join.

A host is written backwards by its labels ("com.example.www."), so that a rule for
a host and all of its subdomains is one interval of sorted keys.  URLs and rules
are dealt to ranges of keys - a rule to every range that its interval touches - and
each range is swept once in key order with a stack of the rules whose intervals hold
the current key.  Of those whose path starts the URL's path, the longest rule wins.

The range borders come from a bounded sample of keys.  A key that is so frequent
that it makes several borders is spread over all of their ranges.

Defined results: a null URL or one without "://" has an empty host and path; URLs that
no rule fits get the default verdict and a null rule; of equal rules with different
verdicts "block" wins; repeated rows are judged alike; an empty table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Keys that the borders of ranges are chosen from, per range.
KEYS_PER_RANGE = 50


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, in lower case, and the path of a URL; both are empty without a scheme."""
    pattern = r"^[\s\S]*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(url, pattern, n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def host_key(host: Column) -> Column:
    """The labels of a host from the last to the first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def range_borders(keys: DataFrame, ranges: int) -> list[str]:
    """``ranges`` - 1 sorted keys that cut the rows into ranges of about equal size; frequent keys repeat."""
    rows = keys.count()
    share = min(1.0, 2.0 * ranges * KEYS_PER_RANGE / max(rows, 1))
    drawn = sorted(r["key"] for r in keys.sample(share, seed=1).limit(4 * ranges * KEYS_PER_RANGE).collect())
    return [drawn[len(drawn) * i // ranges] for i in range(1, ranges)] if drawn else []


class RuleStack:
    """The rules whose host intervals hold the current key, from the widest to the narrowest."""

    def __init__(self):
        self.levels: list[tuple[str, dict[str, tuple[str, str]], list[int]]] = []

    def move(self, key: str) -> None:
        """Leave the intervals that end before ``key``."""
        while self.levels and not key.startswith(self.levels[-1][0]):
            self.levels.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        if not self.levels or self.levels[-1][0] != key:
            self.levels.append((key, {}, []))
        paths, lengths = self.levels[-1][1:]
        if path not in paths or verdict == "block":
            paths[path] = (rule, verdict)
        if len(path) not in lengths:
            lengths.append(len(path))
            lengths.sort(reverse=True)

    def best(self, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits; of equally long ones that of the narrower host."""
        found: tuple[str | None, str | None] = (None, None)
        for _, paths, lengths in reversed(self.levels):
            for n in lengths:
                rule = paths.get(path[:n]) if n <= len(path) else None
                if rule:
                    if found[0] is None or len(rule[0]) > len(found[0]):
                        found = rule
                    break
        return found


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Per row: page_id, host, path, rule (host and path of the rule, or null) and verdict.

    ``rules`` has the columns host, path and verdict ("allow" or "block").
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path")).withColumn("key", host_key(F.col("host")))
    ranges = max(2, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    borders = range_borders(urls.select("key"), ranges)

    def place_urls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spread = 0
        for batch in batches:
            first = np.array([bisect_left(borders, k) for k in batch["key"]], np.int64)
            last = np.array([bisect_right(borders, k) for k in batch["key"]], np.int64)
            place = first + (np.arange(len(batch)) + spread) % (last - first + 1)
            spread += len(batch)
            yield batch.assign(range=place.astype(np.int32), kind=1, rule=None, verdict=None)

    def place_rules(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # The interval of a prefix that ends in "." ends before the same prefix with the next character, "/".
            spans = [np.arange(bisect_left(borders, k), bisect_right(borders, k[:-1] + "/") + 1) for k in batch["key"]]
            held = batch.loc[batch.index.repeat([len(s) for s in spans])]
            yield held.assign(range=np.concatenate([*spans, np.zeros(0, int)]).astype(np.int32), kind=0)

    columns = "page_id long, host string, path string, key string, range int, kind int, rule string, verdict string"
    names = [c.split()[0] for c in columns.split(", ")]
    lowered = F.translate("host", UPPER, LOWER)
    ruled = rules.where("host is not null and path is not null and verdict is not null").select(
        F.lit(None).cast("long").alias("page_id"), lowered.alias("host"), "path", host_key(lowered).alias("key"),
        F.concat(lowered, "path").alias("rule"), "verdict")
    placed = urls.withColumn("page_id", F.col("page_id").cast("long")).mapInPandas(lambda b: (x[names] for x in place_urls(b)), columns).unionByName(
        ruled.mapInPandas(lambda b: (x[names] for x in place_rules(b)), columns))
    dealt = placed.repartition(ranges, "range").sortWithinPartitions("range", "key", "kind")

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stack, current = RuleStack(), None
        for batch in batches:
            judged = []
            for place, key, kind, path, rule, verdict in zip(*(batch[c].tolist() for c in ("range", "key", "kind", "path", "rule", "verdict"))):
                if place != current:
                    stack, current = RuleStack(), place
                stack.move(key)
                if kind == 0:
                    stack.add(key, path, rule, verdict)
                    judged.append((None, None))
                else:
                    judged.append(stack.best(path))
            batch["rule"], batch["verdict"] = [j[0] for j in judged], [j[1] or default for j in judged]
            yield batch.loc[batch["kind"] == 1, ["page_id", "host", "path", "rule", "verdict"]]

    return dealt.mapInPandas(sweep, "page_id long, host string, path string, rule string, verdict string")
