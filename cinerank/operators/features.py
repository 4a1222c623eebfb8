"""Genre features: the label vocabulary, 0/1 encodings and genre signatures.

The vocabulary is the sorted set of labels the catalog carries; it defines the
feature space. Excluded labels never enter it, since their films are gone
before it is built, and labels differing only in case are different labels.

Instead of dense vectors, the neighbour search works on *signatures*: the
sorted distinct label set of a film, or of a viewer restricted to the
vocabulary. Similarity depends only on the two signatures, and the number of
distinct signatures is bounded by the label combinations in use, not by the
number of films or viewers.

The vocabulary is small (one entry per label) and is used as a scalar
subquery: Spark computes it once and inlines the sorted array, so viewers are
restricted to it with an array intersection instead of a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.scoring import cosine_of_sets
from cinerank.functions.text import signature, token_set


def vocabulary_labels(catalog: DataFrame) -> DataFrame:
    """Distinct labels of the catalog's genre lists (empty label included)."""
    return catalog.select(F.explode("genres_list").alias("label")).distinct()


def vocabulary_array(catalog: DataFrame) -> Column:
    """The sorted vocabulary as one array value (a scalar subquery)."""
    labels = vocabulary_labels(catalog)
    return labels.agg(F.sort_array(F.collect_list("label")).alias("vocabulary")).scalar()


def genre_vocabulary(catalog: DataFrame) -> DataFrame:
    """Labels indexed from 0 in ascending code-point order, without gaps."""
    labels = vocabulary_labels(catalog)
    one = labels.agg(F.sort_array(F.collect_list("label")).alias("vocabulary"))
    return one.select(F.posexplode("vocabulary").alias("label_index", "label")).select(
        "label", F.col("label_index").cast("int").alias("label_index"))


def item_signature(list_col: str = "genres_list") -> Column:
    return signature(F.col(list_col))


def user_signature(tokens: Column, vocabulary: Column) -> Column:
    """A viewer's known labels: distinct tokens found in the vocabulary, sorted."""
    return F.sort_array(F.array_intersect(tokens, vocabulary))


def multi_hot(labels: Column, vocabulary: Column) -> Column:
    """0/1 vector over the vocabulary: 1 where the label is in ``labels``."""
    return F.transform(vocabulary, lambda v: F.array_contains(labels, v).cast("int"))


def multi_hot_items(catalog: DataFrame) -> DataFrame:
    """One 0/1 genre vector per distinct catalog film."""
    vocab = vocabulary_array(catalog)
    films = catalog.select("tconst", "genres_list").dropDuplicates(["tconst"])
    films = films.withColumn("vocabulary", vocab)
    return films.select("tconst", multi_hot(F.col("genres_list"), F.col("vocabulary")).alias("vector"))


def multi_hot_profiles(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """One 0/1 vector per current profile; unknown labels are ignored."""
    vocab = vocabulary_array(catalog)
    tokens = token_set("preferred_genres")
    with_vocab = latest.select("user_id", tokens.alias("tokens"), vocab.alias("vocabulary"))
    return with_vocab.select("user_id", multi_hot(F.col("tokens"), F.col("vocabulary")).alias("vector"))


def item_genre_signatures(catalog: DataFrame) -> DataFrame:
    """Distinct film genre sets with the number of films sharing each."""
    films = catalog.select("tconst", item_signature().alias("signature")).dropDuplicates(["tconst"])
    return films.groupBy("signature").agg(F.count(F.lit(1)).alias("films"))


def with_user_signature(viewers: DataFrame, catalog: DataFrame,
                        tokens_col: str = "genre_tokens") -> DataFrame:
    """Add ``signature``: the viewer's distinct tokens that the vocabulary holds."""
    return viewers.withColumn("signature",
                              user_signature(F.col(tokens_col), vocabulary_array(catalog)))


def user_genre_signatures(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct in-vocabulary viewer genre sets with the number of viewers."""
    sigs = latest.select(user_signature(token_set("preferred_genres"),
                                        vocabulary_array(catalog)).alias("signature"))
    return sigs.groupBy("signature").agg(F.count(F.lit(1)).alias("users"))


def signature_similarity(user_sigs: DataFrame, item_sigs: DataFrame) -> DataFrame:
    """Cosine of every viewer signature with every film signature.

    The result is by definition the full product of the two *distinct*
    signature sets (zero pairs included), so it is computed as one: both sides
    are already reduced to distinct label sets, whose number depends on the
    label combinations in use, not on the number of films or viewers. The
    recommenders never build this product; they join on shared labels.
    """
    u = user_sigs.select(F.col("signature").alias("user_signature"))
    g = item_sigs.select(F.col("signature").alias("item_signature"))
    return u.crossJoin(g).select(
        "user_signature", "item_signature",
        cosine_of_sets(F.col("user_signature"), F.col("item_signature")).alias("similarity"))
