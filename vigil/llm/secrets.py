"""Secrets in texts, told from harmless strings by a random forest.

Candidates are long runs of letters, digits and key signs that hold a digit, and whatever is assigned
to the name of a credential. The forest judges their length, changes of character class, coverage by
ordinary words, the path of the document and the neighbouring words, and is trained from labelled findings. Where nobody has labelled any,
``seed_labels`` labels those whose format or name leaves no doubt, and the forest carries over to
the rest. All of it runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.storage import stored
from vigil.sources.tables import read_table

#: A credential's name and the sign that assigns its value.
NAMED = (r"(?i:passw(?:or)?d|passwd|pwd|secret|token|api[_ -]?key|access[_ -]?key|secret[_ -]?key|credential|auth)s?(?![A-Za-z])"
         r"[\w-]{0,40}+[\"']?+[ \t]*+[:=]{1,3}+[ \t]*+[\"']?+")
_RUN = r"(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"
#: A named value: a whole run, else all up to the closing quote, else all up to a space or separator.
_VALUE = (rf"(?:{_RUN}(?![^\s\"',;.:&<)\]}}])|(?<=\")[^\"\n]++(?=\")|(?<=')[^'\n]++(?=')"
          r"|[^\s\"',;&]*[^\s\"',;&.:)\]}])")
CANDIDATE = rf"{NAMED}{_VALUE}|(?<![A-Za-z0-9+/_-]){_RUN}"
#: Characters kept of the text before and after a candidate.
BEFORE, AFTER = 48, 24
THRESHOLD = 0.5
REDACTED = "[secret]"
#: Distinct labelled findings of each kind that the forest learns from.
LEARN = 10_000
#: A word counts as ordinary once it stands near this many candidates.
ORDINARY = 5
_ISSUED = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36,}$|^sk_live_[A-Za-z0-9]{16,}$|^xox[abprs]-[A-Za-z0-9-]{10,}$"
_HARMLESS = r"^[0-9-]+$|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
#: Assigned values that stand for a secret or fetch it: keywords, masks, references and calls.
_STAND_IN = (r"(?i)^(null|none|nil|true|false|undefined|required|optional|string|str|change_?me|x+|\*+|\.+|your[\w -]*"
             r"|[<$%{].*|[\w.]+[(\[].*|(os|process|env|config|self|settings)\..*)$")
_HARMLESS_NAME = r"(?i)(commit|sha\d*|md5|checksum|digest|revision|uuid|isbn)[\"']?\s*[:= ]+\s*[\"']?$"


def _value(match: Column) -> Column:
    return F.regexp_replace(match, f"^{NAMED}(?=.)", "")


def findings(docs: DataFrame) -> DataFrame:
    """One row for each candidate: ``doc_id``, ``path``, ``of_text``, ``nth``, ``found``, ``before`` and ``after``.

    ``of_text`` is a hash of the text that holds it. Null and empty texts have none; repeated candidates
    are rows of their own. Only ``doc_id``, ``text`` and ``path`` are read.
    """
    around = docs.select("doc_id", "path", F.xxhash64("text").alias("of_text"),
                         F.regexp_extract_all("text", F.lit(CANDIDATE), 0).alias("all"), "text").where(
        F.size("all") > 0).withColumn("rest", F.split("text", CANDIDATE, -1)).drop("text")
    name = lambda match: F.substring(match, F.lit(1), F.length(match) - F.length(_value(match)))
    each = F.transform("all", lambda match, i: F.struct(
        i.alias("nth"), _value(match).alias("found"),
        F.substring(F.concat(F.substring(F.get("rest", i), -BEFORE, BEFORE), name(match)), -BEFORE, BEFORE).alias("before"),
        F.substring(F.get("rest", i + 1), 1, AFTER).alias("after")))
    return around.select("doc_id", "path", "of_text", F.inline(each))


def seed_labels(found: DataFrame) -> DataFrame:
    """Add ``label``: 1 for issued formats and named credentials; 0 for numbers, UUIDs, digests, stand-ins and prose.

    Bare named values of letters alone are labelled only where more prose follows; the forest judges the rest.
    """
    value = F.col("found")
    prose = value.rlike(r"^\p{L}+$") & F.col("after").rlike(r"^[,;]? \p{L}")
    quoted = F.col("before").rlike("[\"']$")
    return found.withColumn("label", F.when(value.rlike(_ISSUED), 1.0)
                            .when(value.rlike(_HARMLESS) | F.col("before").rlike(_HARMLESS_NAME) | value.rlike(_STAND_IN), 0.0)
                            .when(F.col("before").rlike(f"{NAMED}$"), F.when(prose, 0.0).when(value.rlike("[^A-Za-z]") | quoted, 1.0)))


def with_features(found: DataFrame) -> DataFrame:
    """Add the numbers and neighbouring words that the forest judges by."""
    near = F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"\p{L}{3,}"), 0)
    ordinary = found.select(F.explode(F.array_distinct(near)).alias("run")).groupBy("run").count().where(
        F.col("count") >= ORDINARY).select("run")
    runs = found.select("found").distinct().select("found", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("found"), F.lit("[a-z]{3,}"), 0))).alias("run"))
    covered = runs.join(ordinary, "run").groupBy("found").agg(F.sum(F.length("run")).alias("covered"))
    size = F.length("found")
    share = lambda pattern: F.regexp_count("found", F.lit(pattern)) / size
    words = lambda c, mark: F.transform(F.regexp_extract_all(F.lower(c), F.lit(r"\p{L}+"), 0), lambda w: F.concat(F.lit(mark), w))
    return found.join(covered, "found", "left").select(
        *found.columns, size.cast("double").alias("size"), share("[0-9]").alias("digits"), share("[A-Z]").alias("capitals"),
        share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]").alias("changes"),
        (F.size(F.array_distinct(F.split("found", ""))) / size).alias("variety"),
        (F.coalesce("covered", F.lit(0)) / size).alias("coverage"),
        F.coalesce(F.col("path").rlike("(?i)test|example|sample|fixture|doc").cast("double"), F.lit(0.0)).alias("sample_path"),
        F.coalesce(F.regexp_count("path", F.lit("/")).cast("double"), F.lit(0.0)).alias("depth"),
        F.col("before").rlike("[:=]\\s*[\"']?$").cast("double").alias("assigned"),
        F.col("before").rlike(f"{NAMED}$").cast("double").alias("named"),
        F.col("before").rlike("[\"']$").cast("double").alias("quoted"),
        F.col("found").rlike(_STAND_IN).cast("double").alias("stand_in"),
        F.concat(F.slice(F.reverse(words("before", "<")), 1, 3), F.slice(words("after", ">"), 1, 1)).alias("near"))


NUMBERS = ["size", "digits", "capitals", "changes", "variety", "coverage", "sample_path", "depth", "assigned",
           "named", "quoted", "stand_in"]


def train(labelled: DataFrame) -> PipelineModel | None:
    """Fit the forest to findings with features and a ``label``; None unless both labels occur.

    Copies of a finding count once, and a repeatable sample of at most ``LEARN`` of each kind is used.
    """
    once = labelled.where("label is not null").dropDuplicates(["found"])
    pick = lambda label: once.where(F.col("label") == label).orderBy(F.xxhash64("found")).limit(LEARN)
    sample = stored(pick(1.0).unionAll(pick(0.0)), "labelled-findings")
    if sample.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="near", outputCol="near_words", numFeatures=128, binary=True),
        VectorAssembler(inputCols=[*NUMBERS, "near_words"], outputCol="features"),
        RandomForestClassifier(numTrees=30, maxDepth=8, seed=11, featureSubsetStrategy="onethird"),
    ]).fit(sample)


def scan(docs: DataFrame) -> DataFrame:
    """All candidates of ``docs`` with ``score`` (0 to 1) and ``is_secret``.

    Without labels of both kinds there is no forest, and undisputed labels alone decide.
    """
    found = stored(with_features(seed_labels(stored(findings(docs), "findings"))), "finding-features")
    forest = train(found)
    if forest is None:
        scored = found.withColumn("score", F.coalesce("label", F.lit(0.0)))
    else:
        scored = forest.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "path", "of_text", "nth", "found", "before", "after", "score",
                         (F.col("score") >= THRESHOLD).alias("is_secret"))


def redact(docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; all other columns and rows stay.

    A string judged secret once is replaced wherever it is a candidate in that text. Texts are matched by
    their hash, so rows without an id and repeated ids are redacted too. Only texts that hold a candidate
    are joined with their findings.
    """
    secrets = scanned.where("is_secret").groupBy(F.col("of_text").alias("_text")).agg(F.collect_set("found").alias("_secrets"))
    holds = F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))
    rest = F.split("text", CANDIDATE, -1)
    clean = lambda match: F.when(F.array_contains("_secrets", _value(match)), F.concat(
        F.substring(match, F.lit(1), F.length(match) - F.length(_value(match))), F.lit(REDACTED))).otherwise(match)
    pieces = F.zip_with(rest, F.regexp_extract_all("text", F.lit(CANDIDATE), 0),
                        lambda between, match: F.concat(between, F.coalesce(clean(match), F.lit(""))))
    text = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(F.array_join(pieces, ""))
    changed = docs.where(holds).join(secrets, F.xxhash64("text") == F.col("_text"), "left").withColumn("text", text)
    return docs.where(~holds).unionByName(changed.select(*docs.columns))


def scan_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate secret of the documents with its verdict; secrets only as digests."""
    docs = read_table(spark, base_dir, "documents").withColumn("path", F.concat_ws("/", "source", "lang"))
    return scan(docs).select("doc_id", "nth", F.length("found").alias("length"),
                             F.sha2("found", 256).alias("found_sha256"), "score", "is_secret")
