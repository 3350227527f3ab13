"""Find and redact personal data: e-mail addresses, IP addresses, card and phone numbers.

Two kinds of spans are found, all with DataFrame functions only:

- Base spans match a strict pattern per kind and pass its check (parts at most
  255, the Luhn sum, the number of digits).  They are always redacted.
- Candidates come from wide patterns: addresses with "at" or "dot" spelt out, and
  digit groups with any separators.  Boosted trees score them by format and
  context, and those above a calibrated threshold are added where no base span lies.

The trees are fitted on the driver to the features of a bounded sample: base spans,
also rewritten the way people hide them, against candidates that are no base span.
They are then applied as one column expression.

Spans are (kind, start, end) in code points, end exclusive.  Defined results: a
null text counts as empty; texts without digits, "@" or "at" have no spans;
repeated rows give the same spans; an empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.ragged import give_back_memory

KINDS = ("email", "ip", "card", "phone")
# Strict patterns.  Possessive repeats can't recurse or backtrack on long texts, and a match starts
# where the last one ended or at the begin of a run, so that long runs are scanned once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to be tried.
NEEDS = {"email": r"@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)"
# Wide patterns of the candidates.
SPELT = (r"(?i)(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++ ?(?:@|[(\[] ?at ?[)\]]|(?<= )at(?= )) ?[A-Za-z0-9-]++"
         r"(?:\.[A-Za-z0-9-]++| ?(?:[(\[] ?dot ?[)\]]|(?<= )dot(?= )) ?[A-Za-z0-9-]++)++")
NUMBER = r"[+(]?[0-9](?:[\x20()./-]{0,3}[0-9])++"
HINT = r"(?i)(?:tel|phone|call|fax|mobile|card|mail|contact|fon|karte|carte|tarjeta|appel|llam|ip|host)[^A-Za-z0-9]{0,4}$"

#: Documents of the training sample, on average; boosting rounds; least precision of what is added.
SAMPLE_DOCS, ROUNDS, RATE, PRECISION = 20_000, 24, 0.3, 0.95
#: Most examples that the trees are fitted to.
MOST_EXAMPLES = 200_000
SPAN = "struct<start:int,end:int,value:string>"


def find_spans(text: Column, pattern: str, needs: str) -> Column:
    """All matches of a pattern from the left, as an array of (start, end, value).

    The gaps between matches and the matches themselves have the lengths that
    give each position.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
                       lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + F.length(step["value"])
        span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.when(text.rlike(needs), F.aggregate(steps, begin, add, lambda state: state["spans"])).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes(kind: str, value: Column) -> Column:
    """The check of a strict match."""
    if kind == "ip":
        return value.rlike(rf"^{PART}\.{PART}\.{PART}\.{PART}$")
    if kind == "card":
        return F.length(digits(value)).between(13, 19) & F.call_function("luhn_check", digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(9, 15)
    return F.lit(True)


def base_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one array column per kind, ``_email`` and so on, of its checked strict matches."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.withColumns({f"_{kind}": find_spans(text, PATTERNS[kind], NEEDS[kind]) for kind in KINDS})
    checked = lambda kind: F.filter(f"_{kind}", lambda span: passes(kind, span["value"]))
    return found.withColumns({f"_{kind}": checked(kind) for kind in KINDS})


def numbered(spans: list[Column]) -> Column:
    """The spans of all kinds in one array of (kind number, start, end)."""
    tag = lambda kind: lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    return F.concat(*[F.transform(one, tag(kind)) for kind, one in enumerate(spans)])


def features(value: Column, before: Column, after: Column) -> list[Column]:
    """Numbers that describe the format and the context of a candidate."""
    flag = lambda condition: condition.cast("int")
    return [F.length(digits(value)), F.length(value), F.size(F.split(value, "[^0-9]+")),
            F.length(F.regexp_replace(value, r"[^.]", "")), flag(value.rlike(r"^\+")), flag(value.rlike(r"[()]")),
            flag(value.rlike(r"(?i)@|\bat\b")), flag(value.rlike(r"(?i)\bdot\b")), flag(value.rlike("/")),
            flag(value.rlike(r"(?i)@|[(\[] ?at ?[)\]]")),
            F.length(F.regexp_extract(value, "[0-9]+$", 0)), flag(before.rlike("[A-Za-z0-9=\"$#]$")),
            flag(after.rlike(r"^[A-Za-z0-9%\"]")), flag(before.rlike(HINT)),
            flag((F.length(digits(value)) >= 13) & F.call_function("luhn_check", digits(value)))]


@dataclass
class BoostedTrees:
    """Trees of depth two over candidate features: (feature, threshold, left, right), with numbers as leaves."""

    trees: list = field(default_factory=list)
    bias: float = 0.0
    threshold: float = float("inf")

    def score(self, x: np.ndarray) -> np.ndarray:
        def value(tree) -> np.ndarray:
            if not isinstance(tree, tuple):
                return np.full(len(x), tree)
            return np.where(x[:, tree[0]] <= tree[1], value(tree[2]), value(tree[3]))
        return self.bias + sum(map(value, self.trees), np.zeros(len(x)))

    def expression(self, columns: list[Column]) -> Column:
        """The same score as a column of the features' columns."""
        def value(tree) -> Column:
            if not isinstance(tree, tuple):
                return F.lit(float(tree))
            return F.when(columns[tree[0]] <= tree[1], value(tree[2])).otherwise(value(tree[3]))
        total = F.lit(self.bias)
        for tree in self.trees:
            total = total + value(tree)
        return total


def split_values(values: np.ndarray, most: int = 64) -> np.ndarray:
    """Where a feature may be split: below each of its values but the greatest, or at ``most`` quantiles of them."""
    distinct = np.unique(values)[:-1]
    return distinct if len(distinct) <= most else np.unique(np.quantile(distinct, np.linspace(0, 1, most), method="nearest"))


def grow_tree(x: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int = 2):
    """The split of least loss at each node, down to ``depth``; leaves are damped Newton steps."""
    leaf = lambda g, h: -RATE * g / (h + 1.0)
    best, total = (1e-6, None, None), gradient.sum() ** 2 / (hessian.sum() + 1.0)
    for f in range(x.shape[1]) if depth else ():
        for cut in split_values(x[:, f]):
            left = x[:, f] <= cut
            gain = sum(gradient[s].sum() ** 2 / (hessian[s].sum() + 1.0) for s in (left, ~left)) - total
            if gain > best[0]:
                best = (gain, f, cut)
    if best[1] is None:
        return float(leaf(gradient.sum(), hessian.sum()))
    left = x[:, best[1]] <= best[2]
    return (int(best[1]), float(best[2]), grow_tree(x[left], gradient[left], hessian[left], depth - 1),
            grow_tree(x[~left], gradient[~left], hessian[~left], depth - 1))


def boost(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Fit trees to four fifths of the candidates, and set the threshold on the rest."""
    model = BoostedTrees()
    if not len(y) or y.min() == y.max():
        return model
    held = np.arange(len(y)) % 5 == 0
    fit_x, fit_y, scores = x[~held], y[~held], np.zeros((~held).sum())
    for _ in range(ROUNDS):
        p = 1 / (1 + np.exp(-scores))
        tree = grow_tree(fit_x, p - fit_y, p * (1 - p))
        scores += BoostedTrees([tree]).score(fit_x)
        model.trees.append(tree)
    held_scores = model.score(x[held])
    order = np.argsort(-held_scores, kind="stable")
    precision = np.cumsum(y[held][order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(precision >= PRECISION)
    if len(good):
        model.threshold = max(0.0, float(held_scores[order][good[-1]]))
    return model


def candidates(text: Column) -> Column:
    """The wide matches of a text that may be personal data."""
    spelt = find_spans(text, SPELT, r"(?i)@|[(\[ ]at[)\] ]")
    numbers = F.filter(find_spans(text, NUMBER, r"[0-9]"), lambda s: F.length(digits(s["value"])) >= 7)
    return F.concat(spelt, numbers)


def apart(span: Column, others: list[Column]) -> Column:
    """True where a span overlaps none of the others."""
    free = F.lit(True)
    for spans in others:
        free = free & ~F.exists(spans, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))
    return free


def context(text: Column, span: Column) -> tuple[Column, Column]:
    """The characters just before and after a span."""
    begin = F.greatest(span["start"] - 16, F.lit(0))
    return F.substring(text, begin + 1, span["start"] - begin), F.substring(text, span["end"] + 1, F.lit(2))


def train_trees(docs: DataFrame, text_col: str = "text") -> BoostedTrees:
    """Fit the trees to at most MOST_EXAMPLES spans of about SAMPLE_DOCS different texts, drawn by their hash."""
    different = docs.select(F.approx_count_distinct(F.xxhash64(text_col))).first()[0]
    share = max(1, different // SAMPLE_DOCS)
    text = F.coalesce(F.col("_text"), F.lit(""))
    drawn = docs.select(F.col(text_col).alias("_text")).where(F.pmod(F.xxhash64("_text"), F.lit(share)) == 0).distinct()
    found = base_spans(drawn, "_text").withColumn("_wide", candidates(text))
    bases = [F.col(f"_{kind}") for kind in KINDS]
    known = F.concat(*bases)
    rewritten = [("[+][0-9]{1,3}[ -]?", ""), ("@", " at "), (r"\.", " dot ")]

    def example(span: Column, label: int) -> Column:
        before, after = context(text, span)
        value, hidden = span["value"], span["value"]
        for pattern, word in rewritten:
            hidden = F.regexp_replace(hidden, pattern, word)
        forms = [value] if not label else [value, F.when(value.rlike("[@+]"), hidden).otherwise(value)]
        rows = [F.array(*[c.cast("double") for c in [*features(v, before, after), F.lit(label)]]) for v in forms]
        if label:  # an address may also keep its dots
            half = F.regexp_replace(value, "@", " (at) ")
            rows.append(F.when(value.rlike("@"), F.array(*[c.cast("double") for c in [*features(half, before, after), F.lit(label)]])))
        return F.array_compact(F.array(*rows))

    positive = F.flatten(F.transform(known, lambda s: example(s, 1)))
    negative = F.flatten(F.transform(F.filter("_wide", lambda s: apart(s, bases)), lambda s: example(s, 0)))
    examples = found.select(F.xxhash64("_text").alias("_drawn"), F.posexplode(F.concat(positive, negative)).alias("_place", "x"))
    rows = examples.orderBy(F.xxhash64("_drawn", "_place")).limit(MOST_EXAMPLES).select("x").collect()
    table = np.array([r["x"] for r in rows], float).reshape(len(rows), -1)
    del rows
    table = table[np.lexsort(table.T)] if len(table) else np.zeros((0, 1))
    model = boost(table[:, :-1], table[:, -1])
    give_back_memory()
    return model


def kind_of(value: Column) -> Column:
    """The kind that the format of a candidate suggests."""
    return (F.when(value.rlike(r"(?i)@|\bat\b"), "email").when(value.rlike(r"^[0-9]+(\.[0-9]+){3}$"), "ip")
            .when(F.length(digits(value)) >= 13, "card").otherwise("phone"))


def find_personal_data(docs: DataFrame, model: BoostedTrees, text_col: str = "text") -> DataFrame:
    """``docs`` with its base spans per kind, and with ``_spans``: all spans as (kind number, start, end), sorted."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = base_spans(docs, text_col)
    bases = [F.col(f"_{kind}") for kind in KINDS]
    known = numbered(bases)
    if not model.trees or model.threshold == float("inf"):
        return found.withColumn("_spans", known)
    chosen = F.filter(candidates(text), lambda s: apart(s, bases) & (
        model.expression(features(s["value"], *context(text, s))) >= model.threshold))
    number = lambda value: F.array_position(F.array(*map(F.lit, KINDS)), kind_of(value)).cast("int") - 1
    added = F.transform(chosen, lambda s: F.struct(number(s["value"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.withColumn("_spans", F.array_sort(F.concat(known, added)))


def span_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def span_digests(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Per document: the number of base spans of each kind, a digest of them, and all spans as text."""
    found = find_personal_data(docs.select("doc_id", "text"), model)
    base = numbered([F.col(f"_{kind}") for kind in KINDS])
    return found.select(F.col("doc_id"), *[F.size(f"_{kind}").cast("long").alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("_spans")).alias("spans"))


def redact(docs: DataFrame, model: BoostedTrees, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; a null text stays null.

    Where spans overlap, the later one leaves its mark too but removes only what is left.
    """
    # The caller's columns wait in a struct, so that none can clash with those of the search.
    waiting = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    found = find_personal_data(waiting, model)
    text, kinds = F.col("text"), F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    ordered = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    found = found.withColumn("_spans", ordered)
    # The end of what earlier spans removed, for each span and for the rest of the text.
    ends = F.transform("_spans", lambda s, i: F.when(i == 0, F.lit(0)).otherwise(F.array_max(F.slice("_spans", F.lit(1), i)["end"])))
    kept = F.zip_with("_spans", ends, lambda s, e: F.concat(
        F.substring(text, e + 1, F.greatest(s["start"] - e, F.lit(0))), kinds[s["kind"]]))
    rest = F.substring(text, F.array_max(F.col("_spans")["end"]) + 1, F.length(text))
    clean = F.when(F.size("_spans") > 0, F.concat(F.array_join(kept, ""), rest)).otherwise(text)
    return found.select(*[(clean if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
