r"""Personal data in texts: fixed patterns, and what their contexts reveal.

Well-formed addresses, IPs, card and phone numbers are found by their form.
They then serve as seeds: the words before them are lexical patterns, and a
pattern that mostly introduces known personal data lends its confidence to
whatever else stands in the same place.  What is found so with a high score
supports further patterns.  Patterns and instances score each other until nothing
changes, and the patterns that end up trusted mark further spans.

Everything runs as SQL expressions.  Texts are read once; only tokens with a
digit or an at sign enter the graph.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcast.llm.native import let
from cropcast.session import materialize

#: Each kind's pattern.  A match starts where a run of its characters starts, or where the last match ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a text cannot hold the kind.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
#: Any other token that might identify somebody.
TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@](?:\S*[\p{L}\p{N}])?"
#: Such a token with the groups of digits that follow it, as in written phone and account numbers.
CANDIDATE = TOKEN + r"(?:[()-]*+\x20[()-]*+[0-9]++(?:[()-]++[0-9]++)*+(?!\S*[\p{L}\p{N}]))*+"
CONTEXT = 60
#: Matches before a span that its context may reach over, and matches whose places are counted together.
NEAR, GROUP = 8, 64
#: From this score on an instance counts like a seed; three of them just carry a pattern over a confidence of 0.6.
SURE = 0.8
#: Rounds go on while confidences grow in sum by more than this share.
GROWTH = 0.001


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the checksum of card numbers."""
    doubled = F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    summed = F.aggregate(F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("sum"), F.lit(0).alias("at")), lambda a, x: F.when(
        x == "", a).otherwise(F.struct(
            (a["sum"] + F.when(a["at"] == 1, F.get(doubled, x.cast("int"))).otherwise(x.cast("int"))).alias("sum"),
            (1 - a["at"]).alias("at"))))
    return summed["sum"] % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda x: F.length(F.ltrim(x, F.lit("0"))) <= 3) & F.forall(
            F.split(value, r"\."), lambda x: F.right(x, F.lit(3)).cast("int") <= 255)
    if kind == "card":
        return let(_digits(value), lambda x: F.length(x).between(12, 19) & _luhn(x))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def find_spans(text: Column, pattern: str, kind: str | None) -> Column:
    """``struct(start, end, kind, value, before)`` of every match, in code points, end exclusive."""
    def located(values: Column, gaps: Column) -> Column:
        size = lambda i: F.length(F.get(gaps, i)) + F.length(F.get(values, i))
        some = lambda first, last: F.filter(F.sequence(first, last), lambda i: i < last)
        added = lambda first, last: F.aggregate(some(first, last), F.lit(0), lambda n, i: n + size(i))
        # Where every group of matches starts, so that no match adds up more than its own group.
        starts = F.aggregate(F.sequence(F.lit(1), F.floor(F.size(values) / GROUP).cast("int") + 1), F.array(F.lit(0)), lambda found, g: F.array_append(
            found, F.element_at(found, -1) + added((g - 1) * GROUP, F.least(g * GROUP, F.size(values)))))

        def span(i: Column, starts: Column) -> Column:
            group = F.floor(i / GROUP).cast("int")
            start = F.get(starts, group) + added(group * GROUP, i) + F.length(F.get(gaps, i))
            nearest = F.transform(some(F.greatest(i - NEAR, F.lit(0)), i), lambda j: F.concat(
                F.right(F.get(gaps, j), F.lit(CONTEXT)), F.get(values, j)))
            before = F.right(F.concat(F.array_join(nearest, ""), F.get(gaps, i)), F.lit(CONTEXT))
            return let(start, lambda start: F.struct(
                start.alias("start"), (start + F.length(F.get(values, i))).alias("end"), F.lit(kind).cast("string").alias("kind"),
                F.get(values, i).alias("value"), before.alias("before")))

        return let(starts, lambda starts: F.transform(F.sequence(F.lit(0), F.size(values) - 1), lambda i: span(i, starts)))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda values: F.when(
        F.size(values) > 0, let(F.split(text, pattern), lambda gaps: located(values, gaps))))


def other_spans(text: Column, base: Column) -> Column:
    """The candidates outside the spans in ``base``; one that runs into such a span is taken token by token."""
    apart = lambda x: ~F.exists(base, lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    tokens = lambda x: F.transform(find_spans(x["value"], TOKEN, None), lambda y: F.struct(
        (x["start"] + y["start"]).alias("start"), (x["start"] + y["end"]).alias("end"), y["kind"].alias("kind"), y["value"].alias("value"),
        F.right(F.concat(x["before"], y["before"]), F.lit(CONTEXT)).alias("before")))
    found = F.coalesce(find_spans(text, CANDIDATE, None), F.filter(base, lambda _: F.lit(False)))
    return F.filter(F.flatten(F.transform(found, lambda x: F.when(apart(x), F.array(x)).otherwise(tokens(x)))), apart)


def known_spans(text: Column) -> Column:
    """The valid spans of all four kinds, by start and then by kind in the order above."""
    found = []
    for kind, pattern in PATTERNS.items():
        possible = F.contains(text, F.lit(NEEDED[kind])) if kind in NEEDED else F.lit(True)
        found.append(F.when(possible, F.filter(find_spans(text, pattern, kind), partial(_valid, kind))))
    return in_order(F.flatten(F.filter(F.array(*found), lambda x: x.isNotNull())))


def in_order(spans: Column) -> Column:
    """Spans by start, then by kind as listed in :data:`PATTERNS`, then by end."""
    place = lambda x: F.array_position(F.array(*[F.lit(k) for k in PATTERNS]), x["kind"])
    return F.transform(F.sort_array(F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), place(x).alias("place"), x["end"].alias("end"), x.alias("span")))), lambda x: x["span"])


def _lead(before: Column) -> Column:
    """The last two words before a span, lower-cased; null if there are fewer."""
    return F.nullif(F.lower(F.regexp_extract(before, r"(?:^|\s)(\S+\s+\S+)\s*$", 1)), F.lit(""))


def trusted_leads(mentions: DataFrame, min_seeds: int, min_confidence: float) -> DataFrame:
    """``lead, kind, confidence`` of the patterns that mostly introduce one kind of personal data.

    ``mentions`` has ``lead, value, kind``, the kind null for candidates.  A
    pattern's confidence is the summed score of its distinct instances over
    their number plus one; an instance's score is one for seeds, else the chance
    that at least one of its patterns is right.  A pattern needs ``min_seeds``
    instances that are seeds or as good as sure.
    """
    edges = materialize(mentions.dropna(subset=["lead"]).groupBy("lead", "value").agg(F.max("kind").alias("seed")), "leads")
    sizes = edges.groupBy("lead").agg(F.count("*").alias("n"))
    seeds = edges.filter("seed is not null").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct()
    scores, most, best = seeds, 0, 0.0
    while True:
        votes = edges.join(scores, "value").groupBy("lead", "kind").agg(
            F.sum("score").alias("sum"), F.count_if(F.col("score") >= SURE).alias("sure"))
        leads = materialize(votes.join(sizes, "lead").withColumn("confidence", F.col("sum") / (F.col("n") + 1)).filter(
            (F.col("sure") >= min_seeds) & (F.col("confidence") >= min_confidence)).groupBy("lead").agg(
            F.max_by("kind", F.struct("confidence", "kind")).alias("kind"), F.max("confidence").alias("confidence")), "trusted-leads")
        count, total = leads.agg(F.count("*"), F.coalesce(F.sum("confidence"), F.lit(0.0))).first()
        if count <= most and total <= best * (1 + GROWTH):
            return leads
        most, best = max(most, count), max(best, total)
        found = edges.filter("seed is null").join(leads, "lead").join(seeds.select("value"), "value", "left_anti").groupBy(
            "value", "kind").agg((1 - F.exp(F.sum(F.log(1 - F.col("confidence"))))).alias("score"))
        scores = seeds.unionByName(found)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", *, min_seeds: int = 3,
                       min_confidence: float = 0.6) -> DataFrame:
    """``key, base, spans`` per input row.

    ``base`` holds the spans found by form, ``spans`` these and those found by
    context, both as ``struct(start, end, kind, value)`` in order of start.  A
    pattern counts from ``min_seeds`` different seeds, or instances as good as
    sure, of one kind and ``min_confidence`` on.  Spans by context never overlap those by form.

    Null and empty texts have no spans.  Repeated rows are each reported.
    Other columns are ignored; an empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), let(body, lambda t: let(
        known_spans(t), lambda base: F.struct(base.alias("base"), other_spans(t, base).alias("other")))).alias("found"))
    rows = materialize(rows.select("row", "key", "found.*"), "personal-data")
    mentions = rows.select("row", F.explode(F.concat("base", "other")).alias("x")).select(
        "row", _lead(F.col("x.before")).alias("lead"), F.lower("x.value").alias("value"), "x.kind", "x")
    leads = trusted_leads(mentions.select("lead", "value", "kind"), min_seeds, min_confidence)
    more = mentions.filter("kind is null").drop("kind").join(leads, "lead").groupBy("row").agg(
        F.collect_list(F.col("x").withField("kind", F.col("kind"))).alias("more"))
    plain = lambda spans: F.transform(spans, lambda x: x.dropFields("before"))
    return rows.join(more, "row", "left").select(
        F.col("key").alias(key), plain(F.col("base")).alias("base"),
        plain(F.when(F.col("more").isNull(), F.col("base")).otherwise(in_order(F.concat("base", "more")))).alias("spans"))
