"""Secret scans: find credentials in texts, and tell live ones from copied examples.

Patterns alone can't tell a working key from the sample key of a manual. The whole
corpus can: a sample is copied by many owners into many repositories, while a working
key is found with its owner alone. So every candidate's value is hashed, and each hash
is counted over the distinct repositories and owners it occurs with.

All work is done by built-in functions. Only candidates are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cinerank.llm.columns import whole_text
from cinerank.operators.joins import hot_key_join
from cinerank.session import materialize

#: Kinds of candidates: a pattern, the group that holds the value, and its least length.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    # Keys that their issuers mark by a prefix: code hosts, chat, payment and map services, signed tokens.
    "issued": (r"(?:gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza|eyJ)[A-Za-z0-9_.-]{16,}", 0, 20),
}
#: Kinds that are reported wherever they stand; the rest only counts when its value is live.
BASE = ["assign", "access", "hex"]
LIVE = "live"


def occurrences(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern in order, each with the number of code points since the one before; null for none."""
    between = F.transform(F.split(text, pattern, -1), F.char_length)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(pattern), F.transform(matches, lambda match, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), match.alias("match"), F.get(between, i).alias("gap"))))


def random_looking(value: Column) -> Column:
    """Whether a value mixes letters and digits and uses at least eight different characters."""
    return value.rlike("[A-Za-z]") & value.rlike("[0-9]") & (F.size(F.array_distinct(F.split(value, ""))) >= 8)


def candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: its document, kind, place in the text and value.

    Takes columns ``id``, ``text``, ``repository`` and ``owner``. A ``mark`` of the text tells
    documents of one id apart.
    """
    places = [occurrences(F.col("text"), kind, pattern) for kind, (pattern, _, _) in KINDS.items()]
    found = F.flatten(F.array_compact(F.array(*places)))
    scanned = docs.select("id", F.xxhash64("text").alias("mark"), "repository", "owner", found.alias("found"))
    so_far = Window.partitionBy("id", "mark", "repository", "owner", "kind").orderBy("i")
    each = scanned.where(F.size("found") > 0).distinct().select("*", F.inline("found")).withColumn(
        "end", F.sum(F.col("gap") + F.char_length("match")).over(so_far))
    value, least = F.col("match"), F.lit(0)
    for kind, (pattern, group, length) in KINDS.items():
        if group:
            value = F.when(F.col("kind") == kind, F.regexp_extract("match", pattern, group)).otherwise(value)
        least = F.when(F.col("kind") == kind, length).otherwise(least)
    return each.withColumn("value", value).where(F.char_length("value") >= least).select(
        "id", "mark", "repository", "owner", "kind", (F.col("end") - F.char_length("match")).alias("start"), "end",
        "value", F.unhex(F.md5("value")).alias("hash"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id",
                 owner_col: str = "source", max_repositories: int = 5, max_owners: int = 1) -> DataFrame:
    """Spans of credentials in each document.

    Returns a row per input row: the id and ``spans``, an array of ``kind``, ``start`` and
    ``end`` (in code points, the end exclusive) ordered by start, then kind:

    * ``assign``: a password, secret, token or key that is assigned a value;
    * ``access``: a cloud access key;
    * ``hex``: a long hexadecimal string;
    * ``live``: the value of any candidate, keys known by their issuer's prefix included, that
      looks random and occurs in at most ``max_repositories`` repositories of ``max_owners``
      owners. Values found more widely are copied examples.

    A missing text counts as empty and has no spans. A missing owner is an owner of its own.
    Repeated rows count as one repository and each get a row. Other columns are ignored. An
    empty table gives an empty one.
    """
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"),
                        F.col(repository_col).alias("repository"), F.col(owner_col).alias("owner"))
    found = materialize(candidates(texts))
    usage = (
        found.groupBy("hash", "owner", "repository").agg(F.lit(1))
        .groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    )
    rare = usage.where((F.col("repositories") <= max_repositories) & (F.col("owners") <= max_owners)).select("hash")
    live = hot_key_join(found.where(random_looking(F.col("value"))), rare, ["hash"], "end").select(
        "id", "mark", F.lit(LIVE).alias("kind"), (F.col("end") - F.char_length("value")).alias("start"), "end")
    base = found.where(F.col("kind").isin(BASE)).select("id", "mark", "kind", "start", "end")
    order = F.array_position(F.array(*map(F.lit, [*BASE, LIVE])), F.col("kind"))
    spans = base.union(live).groupBy("id", "mark").agg(
        F.sort_array(F.collect_set(F.struct("start", order.alias("order"), "end", "kind"))).alias("spans"))
    each = texts.select("id", F.xxhash64("text").alias("mark")).alias("each")
    spans = spans.alias("found")
    joined = each.join(spans, F.col("each.id").eqNullSafe(F.col("found.id"))
                       & (F.col("each.mark") == F.col("found.mark")), "left")
    return joined.select(
        F.col("each.id").alias(id_col),
        F.transform(F.coalesce("spans", F.array()), lambda span: F.struct(
            span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"))).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials in all documents of a folder, with counts and a digest of the pattern matches."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE],
        F.sha2(written(of_kinds(*BASE)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        F.size(of_kinds(LIVE)).cast("long").alias("n_live"),
    )
