"""Cluster query files into subject areas based on the terms they contain."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import repartition_if_small
from sqlinlay.distributed.skew import salted_join
from sqlinlay.distributed.timeline import before, with_running_aggregates
from sqlinlay.functions.text import find_all, make_struct
from sqlinlay.learning.classifier import warn_if_not_converged
from sqlinlay.sources.scratch import materialize
from sqlinlay.sources.store import Store, Version

N_CLUSTERS = 8
N_TOP_TERMS = 10
SEED = 1


class SubjectModel(NamedTuple):
    """A k-means model and the ``vocabulary`` with each term's vector ``index`` and IDF ``weight``."""

    vocabulary: DataFrame
    centres: KMeansModel

    @classmethod
    def load(cls, version: Version) -> "SubjectModel":
        return cls(version.read("vocabulary"), KMeansModel.load(version.tree("model")))


def cluster_queries(
    queries: DataFrame,
    store: Store,
    n_clusters: int = N_CLUSTERS,
    max_iterations: int = 100,
) -> Version:
    """Run k-means on the files' L2-normalized inverse document frequency (IDF) vectors.

    Writes ``assignments``, ``clusters`` (each cluster's size and top terms), and the
    ``vocabulary`` and ``model`` that :meth:`SubjectModel.load` reads.
    """
    with store.commit() as draft:
        documents = materialize(with_terms(queries))
        vocabulary = draft.write("vocabulary", compute_idf_weights(documents))
        vectors = _vectorize(documents, vocabulary)
        model = _fit_kmeans(vectors, n_clusters, max_iterations)
        model.save(draft.new_tree("model"))
        assignments = draft.write(
            "assignments", _with_cluster(documents, vectors, model)
        )
        draft.attach(clusters=describe_clusters(assignments))
    return draft


def compute_idf_weights(documents: DataFrame) -> DataFrame:
    """Return ``(term, index, weight)``, where ``weight`` is the term's exact IDF."""
    n_files = documents.filter(F.size("terms") > 0).count()
    doc_freqs = (
        documents.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    indexed_terms = with_running_aggregates(
        doc_freqs, [], ["term"], index=before(F.sum, F.lit(1))
    )
    index = F.zeroifnull("index").cast("int")
    weight = F.log(n_files / F.col("count"))
    return indexed_terms.select("term", index.alias("index"), weight.alias("weight"))


def with_terms(queries: DataFrame) -> DataFrame:
    """Return ``(query_path, terms)`` with each file's distinct lowercased alphabetic tokens."""
    terms = F.array_distinct(
        find_all(F.lower(F.coalesce("sql_text", F.lit(""))), r"\p{L}++")
    )
    return repartition_if_small(queries).select("query_path", terms.alias("terms"))


def assign_clusters(model: SubjectModel, documents: DataFrame) -> DataFrame:
    """Add ``cluster`` to the output of :func:`with_terms`; null if no term is in the vocabulary."""
    return _with_cluster(
        documents, _vectorize(documents, model.vocabulary), model.centres
    )


def describe_clusters(assignments: DataFrame) -> DataFrame:
    """Return ``(cluster, n_files, terms)`` with terms common in the cluster and rare elsewhere."""
    clustered = assignments.dropna(subset="cluster")
    n_files = F.col("n_files")
    cluster_share = n_files / F.sum(n_files).over(Window.partitionBy("term"))
    rank_window = Window.partitionBy("cluster").orderBy(F.desc("weight"), "term")
    top_terms = (
        clustered.select("cluster", F.explode("terms").alias("term"))
        .groupBy("cluster", "term")
        .agg(F.count("*").alias("n_files"))
        .withColumn("weight", n_files * cluster_share * cluster_share)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= N_TOP_TERMS)
        .groupBy("cluster")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).term.alias("terms"))
    )
    return (
        clustered.groupBy("cluster")
        .agg(F.count("*").alias("n_files"))
        .join(top_terms, "cluster")
    )


def _vectorize(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``(query_path, features)``, writing structs and reading them back as sparse vectors."""
    doc_terms = documents.select("query_path", F.explode("terms").alias("term"))
    entries = F.sort_array(F.collect_list(F.struct("index", "weight"))).alias("entries")
    terms_by_file = salted_join(
        doc_terms, vocabulary, ["term"], by="query_path"
    ).groupBy("query_path")
    norm = F.sqrt(F.aggregate("entries.weight", F.lit(0.0), lambda acc, x: acc + x * x))
    sparse_vector = make_struct(
        type=F.lit(0).cast("byte"),
        size=F.lit(max(1, vocabulary.count())),
        indices="entries.index",
        values=F.transform(
            "entries.weight", lambda x: F.zeroifnull(F.try_divide(x, "norm"))
        ),
    )
    vectors = terms_by_file.agg(entries).withColumn("norm", norm)
    vectors = vectors.select("query_path", sparse_vector.alias("features"))
    return materialize(
        vectors, vectors.select("query_path").schema.add("features", VectorUDT())
    )


def _fit_kmeans(
    vectors: DataFrame, n_clusters: int, max_iterations: int
) -> KMeansModel:
    if vectors.isEmpty():
        vectors = vectors.sparkSession.createDataFrame(
            [(Vectors.dense(0.0),)], ["features"]
        )
    # The block solver fails when there are fewer distinct vectors than clusters.
    kmeans = KMeans(
        k=n_clusters, seed=SEED, maxIter=max_iterations, tol=1e-3, solver="row"
    )
    model = kmeans.fit(vectors)
    warn_if_not_converged(model.summary.numIter, max_iterations)
    return model


def _with_cluster(
    documents: DataFrame, vectors: DataFrame, model: KMeansModel
) -> DataFrame:
    clusters = model.transform(vectors).select(
        "query_path", F.col("prediction").alias("cluster")
    )
    return documents.join(clusters, "query_path", "left")
