"""Secrets in texts: known formats, and tokens that look drawn at random.

Known formats are found by pattern.  Other tokens are judged by two character Markov
models, of random strings and of ordinary identifiers, through the log-likelihood ratio
of their character pairs.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.scratch import bounded_sample, saved
from tidepool.session import read_table

#: kind: pattern, group that must be long enough, its least length
FORMATS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    # a run is matched as a whole, so shorter ones need not be listed
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Tokens with a digit, looked at by the models.  The look-behind and the possessive
#: repeats keep the search linear in very long tokens.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z+/_=-]*+[0-9][A-Za-z0-9+/_=-]*+"
TOKEN_LENGTH = 20
#: Words that stand for ordinary identifiers in training.
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])[A-Za-z][a-z]{5,}(?:[_-][a-z]+)*+(?![A-Za-z0-9+/_=-])"
#: Documents that the models are trained on at most.
TRAINING_ROWS = 5_000
#: Mean log-likelihood ratio per character pair from which a token counts as random.
RANDOM_FROM = 1.5
#: Characters of a lower-cased token, and the share of each model that is spread evenly
#: over them: a random string may have any pair, a word hardly ever an unseen one.
CHARACTERS = 41
EVEN = {"r": 0.3, "o": 0.01}

KINDS = (*FORMATS, "random")


def _pieces(kind: str, pattern: str, group: int, least: int) -> Column:
    """The matches of one pattern, in order, with the length of the text before each."""
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    long_enough = found if group == 0 else F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    return F.transform(F.arrays_zip(F.split("text", pattern, -1).alias("before"), found.alias("match"),
                                    long_enough.alias("value")),
                       lambda x, i: F.struct(F.lit(KINDS.index(kind)).alias("kind"), i.alias("i"),
                                             F.length(x["before"]).alias("gap"), x["match"].alias("match"),
                                             x["value"].alias("value"), (F.length(x["value"]) >= least).alias("valid")))


def _matches(texts: DataFrame) -> DataFrame:
    """Spans of all patterns: doc_id, text_key, kind, start, end, value."""
    patterns = FORMATS | {"random": (TOKEN, 0, TOKEN_LENGTH)}
    parts = [F.when(F.col("text").rlike(p), _pieces(kind, p, group, least)).otherwise(F.array())
             for kind, (p, group, least) in patterns.items()]
    found = (texts.select("doc_id", "text_key", F.inline(F.concat(*parts))).where("match is not null").distinct())
    before = Window.partitionBy("doc_id", "text_key", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("match")).over(before)
    return (found.withColumn("end", end).withColumn("start", F.col("end") - F.length("match")).where("valid")
            .select("doc_id", "text_key", "kind", "start", "end", "value"))


def _pairs(token: str) -> Column:
    return F.explode(F.transform(F.sequence(F.lit(1), F.length(token) - 1),
                                 lambda i: F.substr(F.lower(token), i, F.lit(2))))


def pair_model(random: DataFrame, ordinary: DataFrame) -> DataFrame:
    """Two columns ``token`` of samples -> (pair, ratio): log P(next | character) of each
    model, random minus ordinary."""
    counted = (random.select(_pairs("token").alias("pair"), F.lit(1).alias("r"), F.lit(0).alias("o"))
               .unionByName(ordinary.select(_pairs("token").alias("pair"), F.lit(0).alias("r"), F.lit(1).alias("o")))
               .groupBy("pair").agg(F.sum("r").alias("r"), F.sum("o").alias("o")))
    first = Window.partitionBy(F.substring("pair", 1, 1))
    chance = {c: F.log((1 - even) * F.coalesce(F.try_divide(c, F.sum(c).over(first)), F.lit(0.0)) + even / CHARACTERS)
              for c, even in EVEN.items()}
    return counted.select("pair", (chance["r"] - chance["o"]).alias("ratio"))


def _random_tokens(tokens: DataFrame, model: DataFrame) -> DataFrame:
    """The tokens whose pairs are likelier in the model of random strings."""
    pairs = tokens.select("value").distinct().select("value", _pairs("value").alias("pair"))
    unseen = F.log(F.lit(EVEN["r"] / EVEN["o"]))
    # one row per pair of at most CHARACTERS characters, so the model can be broadcast
    return (pairs.join(F.broadcast(model), "pair", "left").groupBy("value")
            .agg(F.avg(F.coalesce("ratio", unseen)).alias("ratio")).where(F.col("ratio") >= RANDOM_FROM).select("value"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) -> doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    Spans are kind:start:end in code points, end exclusive, ordered by start and then by
    kind.  ``base_sha256`` is the SHA-256 of those of known formats; ``spans`` also has
    random tokens that touch none of these.  Null and empty texts have no spans, and
    repeated rows each give a row.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    matches = saved(_matches(keyed.where("text is not null")), "secrets")
    base = matches.where(F.col("kind") < len(FORMATS))
    tokens = matches.where(F.col("kind") == len(FORMATS))
    ordinary = (bounded_sample(docs.select("doc_id", "text"), TRAINING_ROWS)
                .select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0)))).alias("token")))
    random = base.where("kind > 0 or value rlike '[0-9].*[0-9]'").select(F.col("value").alias("token")).distinct()
    model = saved(pair_model(random.limit(20 * TRAINING_ROWS), ordinary), "pairs")
    spans = base.unionByName(tokens.join(_random_tokens(tokens, model), "value", "left_semi").select(base.columns))

    of_text = Window.partitionBy("doc_id", "text_key").orderBy("start", "kind")
    known = F.col("kind") < len(FORMATS)
    ended = F.max(F.when(known, F.col("end"))).over(of_text.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.min(F.when(known, F.col("start"))).over(of_text.rowsBetween(1, Window.unboundedFollowing))
    name = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    alone = spans.withColumns({"ended": ended, "begins": begins}).where(
        known | ((F.coalesce("ended", F.lit(0)) <= F.col("start"))
                 & (F.coalesce("begins", F.col("end")) >= F.col("end"))))
    listed = (alone.withColumn("span", F.struct("start", "kind", F.concat_ws(":", name, "start", "end").alias("said")))
              .groupBy("doc_id", "text_key")
              .agg(*(F.count_if(F.col("kind") == i).alias(f"n_{k}") for i, k in enumerate(FORMATS)),
                   F.sort_array(F.collect_list("span")).alias("spans")))
    said = lambda spans: F.array_join(F.transform(spans, lambda x: x["said"]), ",")
    listed = listed.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), *(f"n_{k}" for k in FORMATS),
                           said(F.filter("spans", lambda x: x["kind"] < len(FORMATS))).alias("base"),
                           said(F.col("spans")).alias("spans"))
    return (keyed.drop("text").join(listed, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
            .select("doc_id", *(F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in FORMATS),
                    F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
                    F.coalesce("spans", F.lit("")).alias("spans")))


def documents_secrets(spark, folder: str) -> DataFrame:
    """Secrets in the whole ``documents`` table."""
    return find_secrets(read_table(spark, folder, "documents"))
