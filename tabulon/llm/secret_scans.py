"""Secret scans: credential patterns, plus character Markov models for unmarked random strings.

Three patterns always count: assignments to names like ``password``, access key ids and long
hexadecimal runs. Other long tokens are compared under two first-order character models, one of
random strings and one of ordinary identifiers. A token is reported as ``random`` if its
log-likelihood ratio per character and in total reach the thresholds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.columns import apart, larger, let, matches, running_totals

KINDS = ("assign", "access", "hex", "random")
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
MIN_VALUE = 12
#: Tokens that the models judge.
TOKEN = r"[A-Za-z0-9+/_-]{16,}"
#: Character codes are below this; the model table holds SIDE * SIDE ratios.
SIDE = 128


@dataclass(frozen=True)
class RatioModel:
    """Log-likelihood ratio, random over ordinary, of each character given the one before."""

    ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Total ratio of an ASCII token; 0 for tokens under two characters."""
        table = F.split(F.lit(",".join(f"{r:.5g}" for r in self.ratios)), ",").cast("array<double>")
        return let(F.transform(F.split(token, ""), F.ascii), lambda codes: F.aggregate(
            F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0))),
            F.struct(F.lit(0.0).alias("sum"), codes[0].alias("last")),
            lambda acc, c: F.struct((acc["sum"] + table[acc["last"] * SIDE + c]).alias("sum"),
                                    c.alias("last")),
            lambda acc: acc["sum"]))


def base_spans(text: Column) -> Column:
    """The pattern matches as array<struct<start, end, kind>>."""
    def kind(spans: Column, name: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"], s["end"], F.lit(name).alias("kind")))

    long_values = F.filter(matches(text, ASSIGN), lambda m: F.length(
        F.regexp_extract(m["match"], ASSIGN, 2)) >= MIN_VALUE)
    return F.concat(kind(long_values, "assign"), kind(matches(text, ACCESS), "access"),
                    kind(matches(text, HEX), "hex"))


def fit_ratio_model(samples: DataFrame, smoothing: float = 0.5) -> RatioModel:
    """Fit both character models from labelled samples (value string, secret boolean).

    Counts character pairs in Spark; the driver only sees the counts of the pairs, at most
    2 * SIDE * SIDE numbers. NULL values and labels and non-ASCII characters are left out. With
    no sample of a class, its model is uniform.
    """
    codes = F.transform(F.split("value", ""), F.ascii)
    pairs = let(codes, lambda cs: F.transform(
        F.slice(cs, 2, F.greatest(F.size(cs) - 1, F.lit(0))),
        lambda c, i: F.struct(cs[i].alias("a"), c.alias("b"))))
    counted = (samples.filter(F.col("value").isNotNull() & F.col("secret").isNotNull())
               .select("secret", F.explode(pairs).alias("p"))
               .filter((F.col("p.a") < SIDE) & (F.col("p.b") < SIDE))
               .groupBy("secret", "p.a", "p.b").count().collect())
    counts = {True: {}, False: {}}
    after = {True: [0] * SIDE, False: [0] * SIDE}
    for row in counted:
        counts[row["secret"]][row["a"], row["b"]] = row["count"]
        after[row["secret"]][row["a"]] += row["count"]

    def log_p(label: bool, a: int, b: int) -> float:
        return math.log((counts[label].get((a, b), 0) + smoothing)
                        / (after[label][a] + smoothing * SIDE))

    return RatioModel(tuple(log_p(True, a, b) - log_p(False, a, b)
                            for a in range(SIDE) for b in range(SIDE)))


def _samples(values: Column, secret: bool) -> Column:
    return F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(secret).alias("secret")))


def labelled_tokens(docs: DataFrame) -> DataFrame:
    """Samples (value, secret) from texts.

    Values of assignments and access keys are secrets. Not secret are words and numbers, and
    identifiers made of neighbouring words the ways that programmers join them.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)),
                        lambda v: F.length(v) >= MIN_VALUE)
    words = F.array_distinct(F.regexp_extract_all(text, F.lit("[A-Za-z]{2,}|[0-9]+"), F.lit(0)))
    joined = F.lower(F.array_join(words, "_"))
    return docs.select(F.explode(F.concat(
        _samples(F.concat(assigned, F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0))), True),
        _samples(F.array(joined, F.replace(joined, F.lit("_"), F.lit("-")), F.upper(joined),
                         F.replace(F.initcap(F.array_join(words, " ")), F.lit(" ")),
                         F.array_join(words, "/")), False))).alias("s")).select("s.*")


def random_strings(spark: SparkSession, count: int = 3_000) -> DataFrame:
    """Samples (value, secret) of repeatable random strings over the alphabets that keys use: base 64,
    letters and digits, and either case alone with digits."""
    def bits(part: int) -> Column:
        return F.unhex(F.sha2(F.concat_ws(":", F.lit("random string"), F.lit(part), "id"), 256))

    whole = F.replace(F.base64(F.concat(bits(0), bits(1), bits(2))), F.lit("="))
    plain = F.regexp_replace(whole, "[+/]", "")
    return spark.range(count).select(F.explode(_samples(
        F.array(whole, plain, plain, F.lower(plain), F.upper(plain)), True)).alias("s")).select("s.*")


def secret_spans(text: Column, model: RatioModel, min_total: float = 20.0,
                 min_mean: float = 2.0) -> Column:
    """The secrets of a text as array<struct<start, end, kind>>; none if it is NULL or empty.

    Positions are code points, end exclusive. Pattern matches are always kept; ``random`` spans
    never overlap them.
    """
    text = F.coalesce(text, F.lit(""))

    def unmarked(base: Column) -> Column:
        judged = F.filter(matches(text, TOKEN), lambda t: let(
            model.score(t["match"]), lambda r: (r >= min_total) & (r >= min_mean * F.length(t["match"]))))
        spans = F.transform(judged, lambda t: F.struct(t["start"], t["end"],
                                                       F.lit("random").alias("kind")))
        return let(spans, lambda s: apart(s, base))

    return let(base_spans(text), lambda b: F.concat(b, unmarked(b)))


def find_secrets(docs: DataFrame, model: RatioModel) -> DataFrame:
    """Add ``secrets``, the ``secret_spans`` of ``text``. Other columns pass through; a column that is
    already named ``secrets`` is replaced."""
    return docs.withColumn("secrets", secret_spans(F.col("text"), model))


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with the characters that ``spans`` cover replaced by a mark.

    Overlapping spans become one mark. Texts without spans stay as they are, NULL included. The text
    is cut in a form with four bytes a character, in which every position is found at once.
    """
    def cut(wide: Column, ordered: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            return F.decode(F.substring(wide, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")),
                            "UTF-32")

        def joined(reached: Column) -> Column:
            gaps = F.filter(F.transform(ordered, lambda s, i: F.struct(
                reached[i].alias("start"), s["start"].alias("end"))), lambda g: g["start"] <= g["end"])
            last = F.array_max(F.transform(ordered, lambda s: s["end"]))
            return F.array_join(F.concat(F.transform(gaps, lambda g: piece(g["start"], g["end"])), F.array(
                piece(last, F.octet_length(wide) / 4))), mark)

        return let(running_totals(F.transform(ordered, lambda s: s["end"]), larger), joined)

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"])))
    return F.when(F.size(spans) > 0, let(F.encode(text, "UTF-32"), lambda wide: let(
        ordered, lambda o: cut(wide, o)))).otherwise(text)
