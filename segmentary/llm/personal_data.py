"""Personal data by weak supervision: e-mail and IP addresses, card and phone numbers.

Strict patterns give spans that always count. Loose patterns give further
candidates, such as phone numbers without a country code, that need a judgement.
Three labelers vote on every candidate: its pattern, a gazetteer of known domains,
calling codes, issuers and networks, and the words before it. Expectation
maximisation estimates how reliable each labeler is and how likely each pattern of
votes means personal data; these likelihoods train a logistic regression on the
votes and the span's surroundings, which decides on the loose candidates.

Candidates come from Spark's own regular expressions: the pieces between the
matches give their places and their context. All learning sees only counts per
pattern of votes, a few hundred rows however large the corpus is.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentary.llm.text import let
from segmentary.runtime import cut_lineage

KINDS = ("email", "ip", "card", "phone")
# Atomic groups keep the search linear in long runs; a match may go on right after another one (\G).
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LOOSE_EMAIL = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?"
               r"[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++")
LOOSE_PHONE = r"(?<![0-9+().-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"

# Gazetteers: generic top-level domains (others have two letters), calling codes of
# the longest networks, and first digits of card issuers.
DOMAINS = r"(?i)\.(com|org|net|edu|gov|info|biz|io|[a-z]{2})$"
CALLING_CODES = r"^\+(1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
ISSUERS = r"^[3-6]"
RESERVED_NETWORKS = r"^(0|10|127|169\.254|192\.168|22[4-9]|23[0-9]|24[0-9]|25[0-5])\."
# Words before a span that speak for and against personal data.
FOR = r"(?i)(e-?mail|contact|write to|phone|tel|call|fax|mobile|card|visa|address|ip|from)\W*(\w+\W+)?$"
AGAINST = r"(?i)(version|release|isbn|issn|order|invoice|part|serial|section|figure|table|example)\W*(no\.?|number|#)?\W*$"
CONTEXT = 40
EM_ROUNDS = 50
NOTHING = "array<struct<kind:string,start:bigint,end:bigint,strict:boolean,votes:array<int>,touches:int>>"


def _luhn(digits: Column) -> Column:
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.ascii(F.substr(digits, n - i, F.lit(1))) - 48
        return total + F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10 == 0


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, r"[^0-9]+", "")


def _vote(yes: Column, no: Column) -> Column:
    """1 and 0 for and against personal data, -1 for no vote."""
    return F.when(yes, 1).when(no, 0).otherwise(-1)


def _valid(kind: str, match: Column) -> Column:
    """Whether a strict pattern's match holds: 1 strictly, 0 as a loose candidate, NULL not at all."""
    if kind == "ip":
        parts = F.split(match, r"\.")
        return F.when(F.forall(parts, lambda p: F.coalesce(p.try_cast("bigint") <= 255, F.lit(False))), 1)
    if kind == "card":
        return let(_digits(match), lambda d: F.when(F.length(d).between(13, 19), F.when(
            _luhn(d), F.when(F.length(d) >= 16, 1).otherwise(0))))
    if kind == "phone":
        return F.when(F.length(_digits(match)).between(8, 15), 1)
    return F.lit(1)


def _known(kind: str, match: Column) -> Column:
    if kind == "email":
        return _vote(match.rlike(DOMAINS), F.lit(True))
    if kind == "ip":
        return _vote(~match.rlike(RESERVED_NETWORKS), F.lit(True))
    if kind == "card":
        return _vote(match.rlike(ISSUERS), F.lit(True))
    return _vote(match.rlike(CALLING_CODES), match.startswith("+"))


def candidates(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """Matches of ``pattern`` that may be personal data, with places, votes and surroundings."""
    def spans(matches: Column, gaps: Column) -> Column:
        # A match starts after all earlier gaps and matches, and its own gap.
        lengths = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches,
                             lambda g, m: F.struct(F.length(g).alias("gap"), F.length(m).alias("own")))
        starts = F.aggregate(
            lengths, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out")),
            lambda a, x: F.struct((a["at"] + x["gap"] + x["own"]).alias("at"),
                                  F.array_append(a["out"], a["at"] + x["gap"]).alias("out")),
            lambda a: a["out"])

        def span(match: Column, i: Column, start: Column) -> Column:
            before, after = F.right(gaps[i], F.lit(CONTEXT)), F.left(gaps[i + 1], F.lit(1))
            valid = _valid(kind, match) if strict else F.lit(0)
            return F.struct(
                F.lit(kind).alias("kind"), start.cast("bigint").alias("start"),
                (start + F.length(match)).cast("bigint").alias("end"), (valid == 1).alias("strict"),
                F.array(valid, _known(kind, match), _vote(before.rlike(FOR), before.rlike(AGAINST))).alias("votes"),
                (before.rlike(r"[\p{L}\p{N}_]$").cast("int") + after.rlike(r"[\p{L}\p{N}_]").cast("int")).alias("touches"))

        return let(starts, lambda s: F.filter(F.transform(matches, lambda m, i: span(m, i, s[i])),
                                              lambda c: c["strict"].isNotNull()))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(
        F.size(m) == 0, F.array().cast(NOTHING)).otherwise(let(F.split(text, pattern, -1), lambda g: spans(m, g))))


def all_candidates(text: Column) -> Column:
    """Candidates of all kinds; loose ones that overlap a strict one are left out."""
    def found(t: Column) -> Column:
        def digits(c: Column) -> Column:
            return F.when(t.rlike("[0-9]"), c).otherwise(F.array().cast(NOTHING))

        strict = F.concat(
            F.when(F.contains(t, F.lit("@")), candidates(t, "email", EMAIL, True)).otherwise(F.array().cast(NOTHING)),
            digits(candidates(t, "ip", IP, True)), digits(candidates(t, "card", CARD, True)),
            digits(candidates(t, "phone", PHONE, True)))
        loose = F.concat(candidates(t, "email", LOOSE_EMAIL, False), digits(candidates(t, "phone", LOOSE_PHONE, False)))
        return let(strict, lambda s: F.concat(s, F.filter(loose, lambda x: ~F.exists(
            s, lambda y: y["strict"] & (y["start"] < x["end"]) & (x["start"] < y["end"])))))

    return let(F.coalesce(text, F.lit("")), found)


def reliabilities(patterns: list[tuple[str, tuple[int, ...], int]]) -> dict[tuple[str, tuple[int, ...]], float]:
    """Likelihood of personal data for each (kind, votes), from their counts, by expectation maximisation.

    Starts from a majority vote in which the words before a span count twice. A labeler has its own hit and false alarm
    rate for each kind; one case each way is added, so that no rate is 0 or 1.
    """
    belief = {}
    for kind, votes, _ in patterns:
        cast = [x for x, w in zip(votes, (1, 1, 2)) for _ in range(w) if x >= 0]
        belief[kind, votes] = (1 + sum(cast)) / (2 + len(cast))
    for _ in range(EM_ROUNDS):
        prior, rate = {}, {}
        for kind in {k for k, _, _ in patterns}:
            own = [(v, n, belief[kind, v]) for k, v, n in patterns if k == kind]
            prior[kind] = (1 + sum(n * p for _, n, p in own)) / (2 + sum(n for _, n, _ in own))
            for j in range(len(own[0][0])):
                for truth in (0, 1):
                    weight = [(v[j], n * (p if truth else 1 - p)) for v, n, p in own if v[j] >= 0]
                    # Before any evidence a labeler is right in three of four cases.
                    rate[kind, j, truth] = ((3 if truth else 1) + sum(w for x, w in weight if x == 1)) / (
                        4 + sum(w for _, w in weight))
        for kind, votes, _ in patterns:
            yes, no = prior[kind], 1 - prior[kind]
            for j, x in enumerate(votes):
                if x >= 0:
                    yes *= rate[kind, j, 1] if x else 1 - rate[kind, j, 1]
                    no *= rate[kind, j, 0] if x else 1 - rate[kind, j, 0]
            belief[kind, votes] = yes / (yes + no)
    return belief


def _features(kind: Column, votes: Column, touches: Column) -> Column:
    flags = [kind == k for k in KINDS[1:]] + [votes[j] == x for j in range(3) for x in (0, 1)] + [touches > 0]
    return F.array(*[f.cast("double") for f in flags])


def span_classifier(found: DataFrame) -> list[float]:
    """Weights of the final classifier, the intercept last; none if there are no candidates."""
    counts = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes", "s.touches").count().collect()
    if not counts:
        return []
    totals: dict[tuple[str, tuple[int, ...]], int] = {}
    for r in counts:
        totals[r["kind"], tuple(r["votes"])] = totals.get((r["kind"], tuple(r["votes"])), 0) + r["count"]
    belief = reliabilities([(k, v, n) for (k, v), n in sorted(totals.items())])
    rows = [(r["kind"], r["votes"], r["touches"], float(truth), r["count"] * (p if truth else 1 - p))
            for r in sorted(counts, key=str) for p in [belief[r["kind"], tuple(r["votes"])]] for truth in (0, 1)]
    table = found.sparkSession.createDataFrame(
        rows, "kind string, votes array<int>, touches int, label double, weight double").select(
        "label", "weight", array_to_vector(_features(F.col("kind"), F.col("votes"), F.col("touches"))).alias("features"))
    model = LogisticRegression(weightCol="weight", regParam=1e-3).fit(table.coalesce(1))
    return [*map(float, model.coefficients), float(model.intercept)]


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text).

    ``spans`` holds (kind, start, end, strict, score) in code points, end exclusive, by
    kind and start: all strict matches, and the loose candidates that the
    classifier accepts. NULL and empty texts have none; equal texts have equal spans.
    """
    found = cut_lineage(docs.select("doc_id", all_candidates(F.col("text")).alias("spans")))
    weights = span_classifier(found)

    def score(s: Column) -> Column:
        if not weights:
            return F.lit(0.0)
        products = F.zip_with(_features(s["kind"], s["votes"], s["touches"]),
                              F.array(*map(F.lit, weights[:-1])), lambda x, w: x * w)
        return 1 / (1 + F.exp(-F.aggregate(products, F.lit(weights[-1]), lambda a, x: a + x)))

    order = F.array(*map(F.lit, KINDS))
    scored = F.transform("spans", lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("place"), s["start"].alias("start"), s["end"].alias("end"),
        s["kind"].alias("kind"), s["strict"].alias("strict"), score(s).alias("score")))
    kept = F.array_sort(F.filter(scored, lambda s: s["strict"] | (s["score"] >= 0.5)))
    return found.select("doc_id", F.transform(kept, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["strict"].alias("strict"), s["score"].alias("score"))).alias("spans"))
