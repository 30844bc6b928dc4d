"""Retrieval queries: sentences, chunks, BM25, vector search, fusion and answers.

The stored chunk collection (``chunk_points``) is the corpus: each point is
one document for BM25 and one vector for cosine search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.operators import chunking, fusion, lexical, models, vectors
from supportlake.operators.lexical import LexicalIndex
from supportlake.operators.reindex import reindex_changed
from supportlake.operators.replies import suggest_replies
from supportlake.plans.jobs import build_index, hybrid_search
from supportlake.workspace import fresh_dir, read_table


def _points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "chunk_points")


def _questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "support_questions")


def build_lexical_index(spark: SparkSession, sf_dir: str) -> str:
    """Store a BM25 index over the stored chunks and return its path, which searches take as ``index``."""
    path = fresh_dir(spark, "lexical")
    LexicalIndex.build_to(_points(spark, sf_dir).select("point_id", "text"), path)
    return path


def _lexical(spark: SparkSession, sf_dir: str, index: str | None = None) -> LexicalIndex:
    """The BM25 index stored at ``index``, or a new one over the stored chunks."""
    return LexicalIndex.load(spark, index or build_lexical_index(spark, sf_dir))


def split_ticket_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every silver text split into sentences at white space after . ! or ?"""
    return chunking.split_sentences(read_table(spark, sf_dir, "silver_tickets"))


def chunk_ticket_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overlapping windows of three sentences per silver row."""
    return chunking.chunk_tickets(read_table(spark, sf_dir, "silver_tickets"))


def index_ticket_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chunk, number, embed and index every silver ticket; returns the chunk table."""
    index = build_index(spark, read_table(spark, sf_dir, "silver_tickets"), fresh_dir(spark, "index"))
    return index.chunks


def tokenize_chunk_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lower-cased white-space tokens of every stored chunk."""
    return lexical.tokenize(_points(spark, sf_dir))


def bm25_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(term, point, tf, dl) postings of the stored chunks, written as a table."""
    return _lexical(spark, sf_dir).postings.select("term", "point_id", "tf", "dl")


def bm25_term_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Document frequency, raw IDF and floored IDF of every term."""
    return _lexical(spark, sf_dir).terms


def bm25_corpus_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The one row of corpus statistics BM25 needs, stored next to the postings."""
    return _lexical(spark, sf_dir).corpus.select("documents", "total_tokens", "avgdl", "terms", "mean_raw_idf")


def bm25_chunk_scores(spark: SparkSession, sf_dir: str, index: str | None = None) -> DataFrame:
    """BM25 of every chunk that shares a token with a question."""
    return _lexical(spark, sf_dir, index).scores(_questions(spark, sf_dir))


def bm25_top_k_chunks(spark: SparkSession, sf_dir: str, k: int = 10, index: str | None = None) -> DataFrame:
    """The k best chunks per question over the whole corpus, zero scores included."""
    return _lexical(spark, sf_dir, index).top_k(_questions(spark, sf_dir), k)


def lexical_search_questions(spark: SparkSession, sf_dir: str, k: int = 10, index: str | None = None) -> DataFrame:
    """Lexical top k per question, with the chunk text."""
    questions = _questions(spark, sf_dir)
    hits = _lexical(spark, sf_dir, index).top_k(questions, k)
    return fusion.attach_payload(hits, _points(spark, sf_dir), ["text"], fusion.hits_bound(questions, k)).select(
        "query_id", "rank", "point_id", "score", "text")


def create_vector_collection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cosine collection of the stored points, with each point's dimension and norm."""
    coll = vectors.create_collection(_points(spark, sf_dir), fresh_dir(spark, "vectors"))
    return coll.select("point_id", "dim", "norm")


def cosine_top_k_chunks(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Exact cosine top k chunks per question vector."""
    return vectors.cosine_top_k(_questions(spark, sf_dir), _points(spark, sf_dir), k)


def vector_search_questions(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Vector top k per question, with each chunk's ticket and text."""
    points, questions = _points(spark, sf_dir), _questions(spark, sf_dir)
    hits = vectors.cosine_top_k(questions, points, k)
    return fusion.attach_payload(hits, points, ["tweet_id", "chunk_no", "text"], fusion.hits_bound(questions, k)).select(
        "query_id", "rank", "point_id", "score", "tweet_id", "chunk_no", "text")


def build_vector_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The list that each stored point lies in, of a new index for approximate search."""
    path = fresh_dir(spark, "vector-index")
    vectors.build_vector_index(_points(spark, sf_dir), path)
    return spark.read.parquet(f"{path}/points").select("point_id", "list_no")


def approx_nearest_chunks(spark: SparkSession, sf_dir: str, k: int = 10, index: str | None = None) -> DataFrame:
    """About the k nearest chunks per question vector, from the vector index at ``index`` or a new one."""
    if not index:
        index = fresh_dir(spark, "vector-index")
        vectors.build_vector_index(_points(spark, sf_dir), index)
    return vectors.approx_top_k(_questions(spark, sf_dir), index, k)


def rrf_fuse_rankings(spark: SparkSession, sf_dir: str, k: int = 10, index: str | None = None) -> DataFrame:
    """Each question's vector and lexical top k fused by reciprocal rank."""
    questions, points = _questions(spark, sf_dir), _points(spark, sf_dir)
    vec = vectors.cosine_top_k(questions, points, k)
    lex = _lexical(spark, sf_dir, index).top_k(questions, k)
    return fusion.rrf_fuse([vec, lex])


def hybrid_search_questions(spark: SparkSession, sf_dir: str, index: str | None = None) -> DataFrame:
    """The five best fused chunks per question, with text."""
    return hybrid_search(_questions(spark, sf_dir), _points(spark, sf_dir), _lexical(spark, sf_dir, index))


def search_result_snippets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hybrid results as rank, four-decimal score and a 200-character snippet."""
    return fusion.snippets(hybrid_search_questions(spark, sf_dir))


def assemble_prompt_context(spark: SparkSession, sf_dir: str,
                            template: str = fusion.DEFAULT_TEMPLATE) -> DataFrame:
    """One answer prompt per question from its top three hybrid results."""
    return fusion.assemble_prompts(hybrid_search_questions(spark, sf_dir), _questions(spark, sf_dir), template)


def rerank_candidates(spark: SparkSession, sf_dir: str, scorer=None, index: str | None = None) -> DataFrame:
    """Each question's five fused chunks, scored by a pair model and reordered."""
    return fusion.rerank(hybrid_search_questions(spark, sf_dir, index), _questions(spark, sf_dir), scorer)


def answer_questions_reranked(spark: SparkSession, sf_dir: str, scorer=None, index: str | None = None) -> DataFrame:
    """Hybrid search then rerank: the final answers per question."""
    return rerank_candidates(spark, sf_dir, scorer, index)


def embed_ticket_chunks(spark: SparkSession, sf_dir: str, encoder=None, dim: int = models.DEFAULT_DIM) -> DataFrame:
    """Every stored chunk and every question encoded by one model into dim-sized vectors."""
    chunks = models.embed(_points(spark, sf_dir).select(F.col("point_id").alias("id"), "text"),
                          "text", "vector", encoder, dim).select(F.lit("chunk").alias("kind"), "id", "vector")
    qs = models.embed(_questions(spark, sf_dir).select(F.col("query_id").alias("id"), F.col("query").alias("text")),
                      "text", "vector", encoder, dim).select(F.lit("question").alias("kind"), "id", "vector")
    return chunks.unionByName(qs)


def reindex_changed_tickets(spark: SparkSession, sf_dir: str, encoder=None) -> DataFrame:
    """The chunk collection after re-chunking tickets whose silver text changed."""
    rows, collection = reindex_changed(read_table(spark, sf_dir, "silver_tickets"), _points(spark, sf_dir), encoder)
    collection.write.parquet(f"{fresh_dir(spark, 'reindex')}/points")
    return rows


def suggest_past_replies(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Answers for each question: the replies that the most similar customer tickets got."""
    return suggest_replies(_questions(spark, sf_dir), read_table(spark, sf_dir, "tweet_export"), k)
