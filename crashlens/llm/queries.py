"""One function (spark, data_dir) for each corpus job, over the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from crashlens.llm import byte_bpe, decontaminate, host_trust, licences, ngram_model, prefix_hashes, quality, reshard, simhash, source_terms, vector_codes, warc
from crashlens.llm.words import written
from crashlens.sources.folders import fresh_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rank_file(path: str | None = None) -> bytes:
    """A vocabulary's ranks; by default those for many languages in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether it passes the fixed limits and the isolation forest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    forest = quality.fit_quality_forest(docs, _table(spark, data_dir, "labels"))
    rules = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")
    return quality.judge_quality(docs, forest).select("doc_id", *(f"rules.{c}" for c in rules))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark items, and of which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    items = F.array_join(F.array_sort(F.transform("found.items", lambda i: i.cast("string"))), ",")
    return decontaminate.mark_contamination(docs, _table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        decontaminate.is_contaminated("found").alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the group of near-duplicates that it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded by a rank file (by default that of many languages in TOKENIZER_DIR)."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode_and_decode(docs, rank_file(ranks), keep_ids=False).select("doc_id", "codes.n_tokens", "codes.ids_sha256", "codes.decoded_sha256")


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    found = licences.scan_licences(_table(spark, data_dir, "documents"))
    places = F.transform("named", lambda n: n["at"])
    base = F.transform("named", lambda n: n["label"])
    quoted = F.coalesce(F.transform("spans", lambda s: s["label"]), F.array().cast("array<string>"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.concat(base, quoted)).alias("labels"),
        F.when(F.size("named") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0))).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked: by rule, or else by the trust that reaches its host."""
    return host_trust.judge_urls(_table(spark, data_dir, "pages"), host_trust.RULES)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages into WARC archives, reads these back and tells what each record holds."""
    folder = fresh_folder(spark, "archives")
    warc.write_pages(_table(spark, data_dir, "pages"), folder)
    page = lambda name: F.substring_index(name, ":", -1).try_cast("long")
    return warc.read_archives(spark, folder).select(
        page(F.col("record_id")).alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), F.col("payload_bytes")).alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page(F.col("refers_to")).alias("refers_to"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spreads all documents over 16 shards of nearly equal size, and says where each lies."""
    placed = reshard.reshard(_table(spark, data_dir, "documents").select("doc_id", "text"), fresh_folder(spark, "shards"))
    return placed.select(
        "doc_id",
        reshard.row_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document by a model that has not seen a seventh of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = ngram_model.train(docs.where(~held_out))
    return ngram_model.with_scores(docs, model).select("doc_id", held_out.alias("held_out"), "scores.n_tokens", "scores.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "scores.base_score", "scores.score")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they show these and the next document to be."""
    return prefix_hashes.compare_with_next(_table(spark, data_dir, "documents"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding as a code of 16 bytes, with what is lost by that for it and for all of its label."""
    codes = vector_codes.train_codes(_table(spark, data_dir, "embeddings"))
    columns = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
    if codes is None:
        return spark.createDataFrame([], columns)
    coded = written(vector_codes.encode(codes))
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("same")))
    return joined.select(F.col("key").alias("vec_id"), "code", "error", "label_error", F.lit(codes.sha256()).alias("codebooks_sha256"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's wording is from that of the other sources in its language, and its ten most unusual terms."""
    return source_terms.audit_sources(_table(spark, data_dir, "documents"))
