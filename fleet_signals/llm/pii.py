"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Strictly written values are always found. Looser candidates (``name [at] host [dot] org``, phone numbers
without a country code, card numbers with a wrong check digit) count if a classifier accepts them. No
labels exist for it, so it learns from weak labelers that vote on every span of the corpus: a pattern
(strictly written), a gazetteer (words that announce such a value, known prefixes) and the context (part
of a longer code, hardly any different digits). Expectation maximisation estimates how reliable each
labeler is and how likely each span is real; a logistic regression on the spans' features learns that.
Votes are few yes-or-no values, so the corpus reduces to a small table of counts on the way.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL, HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
AT, DOT = r" ?[\[(] ?at ?[\])] ?", r"(?: ?[\[(] ?dot ?[\])] ?|\.)"
#: Runs of digits that are long enough for a card number.
DIGITS = "(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,}+"
#: Possessive and anchored forms of the plain patterns: the same matches, in time linear in the text.
STRICT = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@{HOST}++(?:\.{HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": DIGITS,
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": rf"(?<!{LOCAL}){LOCAL}++{AT}{HOST}++(?:{DOT}{HOST}++)++",
    "card": DIGITS,
    "phone": r"(?<![0-9A-Za-z+.-])(?:\(0?[0-9]{2,4}\) ?|0?[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9A-Za-z-])",
}
#: What a text must contain for a pattern to be tried.
SIGN = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: Words that announce a value shortly before it.
CUES = {
    "email": "mail|contact|write|reach|address",
    "ip": r"\bip\b|host|server|address|client|login",
    "card": "card|visa|master|amex|credit|payment|account",
    "phone": r"phone|\btel|call|mobile|cell|fax|whatsapp|contact",
}
#: Common endings of addresses, private or public networks, issuers' first digits, area codes.
KNOWN = {
    "email": r"(?i)(com|org|net|edu|gov|io|de|fr|es|uk)$",
    "ip": r"^([1-9]|[1-9][0-9]|1[0-9]{2}|2[0-4][0-9]|25[0-5])\.",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6(011|5))",
    "phone": r"^(\+|\(|0)",
}
VOTES = ("strict", "cue", "known", "glued", "plain")


def _valid(kind: str, body: Column) -> Column:
    """The rules beyond the pattern: numbers of an IP address, check digit, number of digits."""
    digits = F.regexp_replace(body, "[^0-9]", "")
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2}|(?<=0))"
        return body.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """What ``join`` makes of each whole number and all before it, in steps that double their reach."""
    reach = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(reach, values, lambda found, far: F.transform(
        found, lambda x, i: F.when(i >= far, join(x, F.get(found, i - far))).otherwise(x)))


def _spans(kind: str, strict: bool, bodies: Column, gaps: Column) -> Column:
    """Structs of each match: start and end in code points, whether valid, and the votes."""
    ends = _running(F.transform(bodies, lambda body, k: F.length(F.get(gaps, k)) + F.length(body)), lambda x, y: x + y)
    walked = F.transform(F.arrays_zip(ends.alias("end"), bodies.alias("body")), lambda m, k: F.struct(
        (m["end"] - F.length(m["body"])).alias("start"), m["end"].alias("end"), m["body"].alias("body"),
        F.right(F.get(gaps, k), F.lit(30)).alias("before"), F.left(F.get(gaps, k + 1), F.lit(1)).alias("after")))
    digits = lambda m: F.regexp_replace(m["body"], "[^0-9]", "")
    return F.transform(walked, lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), _valid(kind, m["body"]).alias("valid"),
        F.lit(strict).alias("strict"), F.lower(m["before"]).rlike(CUES[kind]).alias("cue"), m["body"].rlike(KNOWN[kind]).alias("known"),
        (m["before"].rlike("[A-Za-z0-9_=/#-]$") | m["after"].rlike("^[A-Za-z0-9_=/#-]")).alias("glued"),
        (F.lit(kind != "email") & (F.size(F.array_distinct(F.split(digits(m), ""))) <= 3)).alias("plain")))


def _apart(spans: Column, fixed: Column) -> Column:
    """The ``spans`` that touch no ``fixed`` one."""
    place = lambda kept: lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(kept).alias("kept"), m.alias("span"))
    both = F.sort_array(F.concat(F.transform(fixed, place(True)), F.transform(spans, place(False))))
    before = _running(F.transform(both, lambda m: F.when(m["kept"], m["end"]).otherwise(0)), F.greatest)
    after = F.reverse(_running(F.transform(F.reverse(both), lambda m: F.when(m["kept"], m["start"]).otherwise(2**31 - 1)), F.least))
    free = F.filter(F.arrays_zip(both.alias("m"), before.alias("before"), after.alias("after")), lambda x: (
        ~x["m"]["kept"] & (x["before"] <= x["m"]["start"]) & (x["after"] >= x["m"]["end"])))
    return F.when((F.size(fixed) > 0) & (F.size(spans) > 0), F.transform(free, lambda x: x["m"]["span"])).otherwise(spans)


def _first(spans: Column) -> Column:
    """The ``spans`` that touch none which starts earlier, or at the same place with an earlier kind."""
    ordered = F.sort_array(F.transform(spans, lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m.alias("span"))))
    ends = _running(F.transform(ordered, lambda m: m["span"]["end"]), F.greatest)
    pairs = F.arrays_zip(ordered.alias("m"), F.concat(F.array(F.lit(0)), ends).alias("before"))
    free = F.filter(pairs, lambda x: x["m"].isNotNull() & (x["before"] <= x["m"]["start"]))
    return F.when(F.size(spans) > 1, F.transform(free, lambda x: x["m"]["span"])).otherwise(spans)


def candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base``, the strict spans by kind and start, and ``more``, the loose candidates
    that touch none of them."""
    columns = docs.columns
    out = docs.withColumn("_text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    none = F.expr("CAST(array() AS array<string>)")
    jobs = [(f"_{name}_{kind}", kind, name == "strict", pattern) for name, group in (("strict", STRICT), ("loose", LOOSE)) for kind, pattern in group.items() if (name, kind) != ("loose", "card")]
    likely = {k: F.col("_text").contains(SIGN[kind]) if strict else F.col("_text").rlike("[\\[(] ?at ?[\\])]" if kind == "email" else "[0-9]{3}") for k, kind, strict, _ in jobs}
    out = out.withColumns({k: F.when(likely[k], F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))).otherwise(none) for k, _, _, pattern in jobs})
    out = out.withColumns({f"{k}_gaps": F.when(F.size(k) > 0, F.split("_text", pattern, -1)).otherwise(none) for k, _, _, pattern in jobs})
    out = out.withColumns({f"{k}_spans": _spans(kind, strict, F.col(k), F.col(f"{k}_gaps")) for k, kind, strict, _ in jobs})
    strict = F.concat(*[F.col(f"{k}_spans") for k, _, strict, _ in jobs if strict])
    loose = F.concat(*[F.col(f"{k}_spans") for k, _, strict, _ in jobs if not strict], F.transform(
        F.filter("_strict_card_spans", lambda m: ~m["valid"] & (m["end"] - m["start"]).between(13, 23)), lambda m: m.withField("strict", F.lit(False))))
    out = out.select(*columns, F.filter(strict, lambda m: m["valid"]).alias("base"), loose.alias("_loose"))
    out = out.withColumn("_loose", F.filter("_loose", lambda m: m["valid"] | (m["kind"] == "card")))
    free = _apart(F.col("_loose"), F.col("base"))
    return out.select(*columns, "base", free.alias("more"))


def reliabilities(votes: np.ndarray, count: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that the spans with each row of ``votes`` are real, by expectation maximisation.

    Labelers vote 1 (real), 0 (not) or -1 (no opinion), independently given the truth. It starts from
    the share of votes for a real value.
    """
    yes, no = votes == 1, votes == 0
    p = (yes.sum(1) + 1) / ((yes | no).sum(1) + 2)
    for _ in range(rounds):
        logs = np.zeros((len(votes), 2))
        for truth, weight in ((0, count * (1 - p)), (1, count * p)):
            right = (weight @ yes + 1 + truth) / (weight @ (yes | no) + 3)  # leans towards the truth
            logs[:, truth] = np.log((weight.sum() + 1) / (count.sum() + 2)) + yes @ np.log(right) + no @ np.log(1 - right)
        p = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))
    return p


def span_classifier(docs: DataFrame) -> Column:
    """Weights of the span features, learnt from the votes on all spans of ``docs``."""
    found = docs.select(F.explode(F.concat("base", "more")).alias("m")).groupBy(*[F.col(f"m.{v}").alias(v) for v in VOTES]).count().collect()
    x = np.array([[float(r[v]) for v in VOTES] for r in found]).reshape(-1, len(VOTES))
    count = np.array([r["count"] for r in found], float)
    votes = np.column_stack([np.where(x[:, 0] > 0, 1, -1), np.where(x[:, 1] > 0, 1, 0), np.where(x[:, 2] > 0, 1, 0), np.where(x[:, 3] > 0, 0, -1), np.where(x[:, 4] > 0, 0, -1)])
    truth = reliabilities(votes, count)
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(len(VOTES) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.clip(np.linalg.solve((x * (count * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), x.T @ (count * (truth - p)) - w), -2, 2)
    return lambda m: sum((m[v].cast("double") * float(c) for v, c in zip(VOTES, w, strict=False)), F.lit(float(w[-1]))) > 0


def find_pii(docs: DataFrame) -> DataFrame:
    """``docs`` (text, ...) with ``base`` and ``spans``: arrays of (kind, start, end), in code points.

    ``base`` has the strictly written values, ``spans`` these and the accepted candidates. Both are
    ordered by kind (email, ip, card, phone), then start. A null text counts as empty.
    """
    found = candidates(docs.drop("base", "more", "spans"))
    accept = span_classifier(found)
    order = F.array(*map(F.lit, STRICT))
    short = lambda spans: F.transform(F.array_sort(F.transform(spans, lambda m: F.struct(F.array_position(order, m["kind"]).alias("k"), m["start"].alias("start"), m["end"].alias("end")))),
                                      lambda m: F.struct(F.element_at(order, m["k"].cast("int")).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    chosen = found.withColumn("more", F.filter("more", accept))
    return chosen.withColumn("more", _first(F.col("more"))).select(*[c for c in found.columns if c not in ("base", "more")], short(F.col("base")).alias("base"), short(F.concat("base", "more")).alias("spans"))


def written(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` (text, ...) with ``[KIND]`` in place of each span. A text without spans stays as it is."""
    found = find_pii(docs).drop("base").withColumn("spans", F.array_sort(F.transform("spans", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind")))))
    cut = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda s, m: F.when(m["end"] <= s["at"], s).otherwise(F.struct(
        m["end"].alias("at"), F.concat(s["out"], F.substring("text", s["at"] + 1, F.greatest(m["start"] - s["at"], F.lit(0))), F.when(m["start"] >= s["at"], F.concat(F.lit("["), F.upper(m["kind"]), F.lit("]"))).otherwise("")).alias("out"))))
    rest = found.withColumn("_cut", F.when(F.size("spans") > 0, cut))
    clean = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.concat("_cut.out", F.substring("text", F.col("_cut.at") + 1, F.length("text"))))
    return rest.withColumn("text", clean).drop("_cut", "spans")
