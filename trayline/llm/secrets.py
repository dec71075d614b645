"""Secrets in documents: a wide pattern finds candidates, a random forest removes false positives.

Everything runs as DataFrame expressions and Spark ML.  The forest sees a
candidate's length, how its characters change kind, how much of it looks like
words of the corpus, the path it was found under and the words before it.  It
learns from findings that people have judged.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.llm.common import stored

CANDIDATE = "[A-Za-z0-9+/_-]{16,}"
CONTEXT_CHARS = 60
DICTIONARY_WORDS = 50_000
FEATURES = ["length", "changes", "alternations", "digits", "coverage", "path_is_sample", "named_secret", "named_digest",
            "placeholder", "assigned"]


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """(key, path, candidate, position, before): every long token of each text, once for each place where it occurs."""
    tokens = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    found = docs.where(F.col(text).isNotNull()).select(
        F.col(key), F.col(path).cast("string").alias("path"), tokens.alias("tokens"), F.split(text, CANDIDATE, -1).alias("between"))
    return (found.select(key, "path", F.explode(_places(F.col("between"), F.col("tokens"))).alias("place"))
            .select(key, "path", "place.candidate", "place.position", "place.before"))


def _places(between: Column, tokens: Column) -> Column:
    """Each token with its position and the characters before it, from the tokens and the pieces of text between them."""
    none = F.array().cast("array<struct<candidate:string,position:int,before:string>>")

    def add(seen: Column, part: Column) -> Column:
        position = seen["end"] + F.length(part["between"])
        before = _last_chars(F.concat(seen["tail"], part["between"]))
        place = F.struct(part["token"].alias("candidate"), position.alias("position"), before.alias("before"))
        return F.struct((position + F.length(part["token"])).alias("end"), _last_chars(F.concat(before, part["token"])).alias("tail"),
                        F.concat(seen["places"], F.array(place)).alias("places"))

    parts = F.zip_with(F.slice(between, 1, F.size(tokens)), tokens, lambda b, t: F.struct(b.alias("between"), t.alias("token")))
    return F.aggregate(parts, F.struct(F.lit(1).alias("end"), F.lit("").alias("tail"), none.alias("places")), add, lambda seen: seen["places"])


def _last_chars(text: Column) -> Column:
    return F.right(text, F.lit(CONTEXT_CHARS))


def word_fragments(docs: DataFrame, folder: str, text: str = "text") -> DataFrame:
    """Letter triples of the commonest words of all texts: (fragment)."""
    words = docs.select(F.explode(F.split(F.lower(text), "[^a-z]+")).alias("word")).where("length(word) BETWEEN 3 AND 12")
    common = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return stored(common.select(F.explode(_triples(F.col("word"))).alias("fragment")).distinct(), folder, "fragments")


def _triples(word: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(word) - 2, F.lit(1))), lambda i: F.substring(word, i, F.lit(3)))


def _share(pattern: str) -> Column:
    return F.regexp_count("candidate", F.lit(pattern)) / F.length("candidate")


def with_features(findings: DataFrame, fragments: DataFrame) -> DataFrame:
    """Findings plus the columns the forest reads; a null path or context counts as empty."""
    pieces = findings.select("candidate").distinct().withColumn("fragment", F.explode(_triples(F.lower("candidate"))))
    coverage = (pieces.join(fragments.withColumn("known", F.lit(1.0)), "fragment", "left")
                .groupBy("candidate").agg(F.avg(F.coalesce("known", F.lit(0.0))).alias("coverage")))
    before, path = F.lower(F.coalesce("before", F.lit(""))), F.lower(F.coalesce("path", F.lit("")))

    def flag(condition: Column) -> Column:
        return condition.cast("double")

    return findings.join(coverage, "candidate").withColumns({
        "length": F.length("candidate").cast("double"),
        "changes": _share("[0-9](?=[^0-9])|[a-z](?=[^a-z])|[A-Z](?=[^A-Z])"),
        "alternations": _share("(?i)[aeiou](?=[b-df-hj-np-tv-z])"),
        "digits": _share("[0-9]"),
        "path_is_sample": flag(path.rlike("(^|[^a-z])(test|tests|spec|example|examples|sample|fixtures?|mock|docs?)([^a-z]|$)")),
        "named_secret": flag(before.rlike("(token|secret|passwo?r?d|api.?key|auth|bearer|credentials?|private.?key)[^a-z0-9]{0,6}$")),
        "named_digest": flag(before.rlike("(commit|sha[0-9]*|md5|checksum|digest|uuid|hash|etag)[^a-z0-9]{0,6}$")),
        "placeholder": flag(F.concat(before, F.lower("candidate")).rlike("example|dummy|placeholder|changeme|x{6}")),
        "assigned": flag(before.rlike("[=:]\\s*[\"']?$")),
    })


def fit_filter(judged: DataFrame, fragments: DataFrame, folder: str, trees: int = 40, depth: int = 6) -> PipelineModel | float:
    """Train on judged findings (candidate, path, before, label 0 or 1); a fixed probability unless both labels occur."""
    rows = stored(with_features(judged.where("label IS NOT NULL"), fragments)
                  .select(*FEATURES, F.col("label").cast("double").alias("label")), folder, "judged")
    least, most = rows.select(F.min("label"), F.max("label")).first()
    if least == most:
        return 1.0 if most is None else most
    inputs = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11).fit(inputs.transform(rows))
    return PipelineModel([inputs, forest])


def scan_secrets(docs: DataFrame, judged: DataFrame, folder: str, key: str = "doc_id", text: str = "text",
                 path: str = "source") -> DataFrame:
    """(key, position, length, sha256, probability, is_secret): every candidate of every text with its verdict.

    A candidate that a text repeats has a row, and a verdict, for each place.
    The secret itself is not repeated in the result; its position and digest
    identify it.  Texts without candidates give no row.  If all judged findings
    agree, so does every verdict; without any, nothing is ruled out.
    """
    fragments = word_fragments(docs, folder, text)
    model = fit_filter(judged, fragments, folder)
    found = with_features(candidates(docs, key, text, path), fragments)
    if isinstance(model, float):
        probability = F.lit(model)
    else:
        found, probability = model.transform(found), vector_to_array("probability")[1]
    return found.select(key, "position", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("sha256"),
                        probability.alias("probability"), (probability >= 0.5).alias("is_secret"))
