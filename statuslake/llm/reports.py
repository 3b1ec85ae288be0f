"""The operators applied to the tables of a data folder: ``(spark, root) -> DataFrame``.

``root`` holds ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``toxic``),
``benchmark`` (``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``).
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statuslake.llm import coded_ids, disclosure, hash_forest, leaks, maxent, merged_pieces, near_copies, packing, piece_counts, term_ranking
from statuslake.llm import toxicity as toxic
from statuslake.llm.tokens import tokenizer_file
from statuslake.session import new_work_dir
from statuslake.sources.tables import read_table


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """True for the rows that a model must not learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, and where."""
    return leaks.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = toxic.train_toxicity(docs, labels.where(~held_out("doc_id", 5, 0)))
    scored = docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), toxic.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    groups = near_copies.group_near_copies(read_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    texts, apart = maxent.hash_words(read_table(spark, root, "documents")), held_out("doc_id", 7, 2)
    model = maxent.train(texts.where(~apart))
    return maxent.score(texts, model).select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).alias("train_tokens"), "base_score", "score"
    )


def coded_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes the ids of all documents to coded files, and lists what these hold."""
    folder = new_work_dir(spark, "ids")
    coded_ids.write_ids(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), folder)
    ids = coded_ids.read_ids(spark, folder)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = read_table(spark, root, "embeddings")
    return hash_forest.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under a vocabulary of scored pieces."""
    return piece_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data, or words that reveal it."""
    found = disclosure.find_disclosures(read_table(spark, root, "documents"))
    names = F.array(*[F.lit(k) for k in disclosure.KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("values", lambda v: v["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(disclosure.PATTERNS)],
        F.sha2(listed(F.col("values")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Sizes and digests of every document's ids under merged pieces, and of the text they give back."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = merged_pieces.decode(merged_pieces.encode(read_table(spark, root, "documents"), model), model)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that fit each benchmark item best."""
    index = term_ranking.index_documents(read_table(spark, root, "documents"))
    return term_ranking.rank_documents(index, read_table(spark, root, "benchmark"))
