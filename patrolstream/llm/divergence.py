"""How far the sources of a language differ in their words.

A term-major index lists for each term the groups (sources of one language) that use it. The
distance of a group to all its peers is one row of a sparse matrix product: the group's terms are
looked up in the index and scattered into one accumulator with a place for every peer, so no pair of
postings is ever written out. Terms that a group lacks still have a small share (smoothing). The
accumulator therefore starts from the shares of absent terms, and each posting corrects them.

The index is cut into blocks of terms, and a group's accumulators of all blocks are added up. All
shares are whole numbers of billionths, so results are exact and do not depend on the blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patrolstream.llm.words import LETTERS, find_words, in_slices
from patrolstream.session import ensure_checkpoint_dir

SCALE = 1_000_000_000
PRIOR = 5
POSTINGS_PER_BLOCK = 500_000
COUNTS = "lang string, source string, term string, n long, n_docs long"


def _count_slices(batches):
    for batch in batches:
        groups = batch.select(["lang", "source"]).to_pandas()
        group, names = pd.factorize(pd.MultiIndex.from_frame(groups))
        langs, sources = (pa.array(names.get_level_values(level), pa.string()) for level in (0, 1))
        for first, texts in in_slices(batch["text"]):
            words, row = find_words(texts, LETTERS)
            terms = words.dictionary_encode()
            size = max(1, len(terms.dictionary))
            in_document, n = np.unique(row * size + terms.indices.to_numpy(), return_counts=True)
            in_group, place = np.unique(group[first + in_document // size] * size + in_document % size, return_inverse=True)
            yield pa.RecordBatch.from_pydict({
                "lang": langs.take(pa.array(in_group // size)), "source": sources.take(pa.array(in_group // size)),
                "term": terms.dictionary.take(in_group % size).cast(pa.string()),
                "n": np.bincount(place, n, len(in_group)).astype(np.int64),
                "n_docs": np.bincount(place, minlength=len(in_group)).astype(np.int64)})


def term_index(documents: DataFrame, min_documents: int) -> DataFrame:
    """(lang, term, postings): the sources that use each term, with how often, for terms in enough documents of a language.

    ``documents`` needs text, lang and source without nulls in lang and source; null text has no terms.
    """
    counts = documents.select("lang", "source", "text").mapInArrow(_count_slices, COUNTS)
    merged = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    return merged.groupBy("lang", "term").agg(
        F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("postings")).where(
        F.col("n_docs") >= min_documents).select("lang", "term", "postings")


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, from 1, exact for any count; 1 where there are no terms at all."""
    whole = (total + PRIOR * terms).cast("decimal(19,0)")
    part = F.call_function("div", (n + PRIOR).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)"), whole)
    return F.when(whole > 0, part + 1).otherwise(F.lit(1)).cast("long")


def row_distances(term: np.ndarray, group: np.ndarray, p: np.ndarray, absent: np.ndarray):
    """For each group a row of summed differences to all peers, as accumulated in one block of terms.

    A posting is (term, group, p), ``absent`` each group's share of a term that it lacks. The distance of
    groups g and h is row g at h plus row h at g.
    """
    order = np.argsort(term, kind="stable")
    term, group, p = term[order], group[order], p[order]
    start = np.flatnonzero(np.r_[True, term[1:] != term[:-1]]) if len(term) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[start, len(term)])
    row_of = np.repeat(np.arange(len(start)), sizes)
    by_group = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[by_group], np.arange(len(absent) + 1))
    for g in range(len(absent)):
        own = by_group[bounds[g]:bounds[g + 1]]
        ordered = np.sort(p[own])
        sums = np.r_[0, np.cumsum(ordered)]
        below = np.searchsorted(ordered, absent)
        row = sums[-1] - 2 * sums[below] + absent * (2 * below - len(own))  # every peer without the group's terms
        gap = np.abs(absent[g] - absent)
        row -= len(own) * gap
        row[g + 1:] += len(start) * gap[g + 1:]  # terms that both lack
        lengths = sizes[row_of[own]]
        ahead = np.cumsum(lengths) - lengths
        postings = np.repeat(start[row_of[own]] - ahead, lengths) + np.arange(lengths.sum())
        mine, later = np.repeat(p[own], lengths), group[postings] > g
        postings, mine = postings[later], mine[later]
        peer, theirs = group[postings], p[postings]
        np.add.at(row, peer, np.abs(mine - theirs) - np.abs(mine - absent[peer]) - np.abs(theirs - absent[g]) + gap[peer])
        row[g] = 0
        yield row


def _block_rows(key, postings: pd.DataFrame, peers: pd.DataFrame) -> pd.DataFrame:
    peers = peers.sort_values("source", ignore_index=True)
    term, _ = pd.factorize(postings["term"])
    group = pd.Index(peers["source"]).get_indexer(postings["source"])
    rows = row_distances(term, group, postings["p"].to_numpy(np.int64), peers["absent"].to_numpy(np.int64))
    return pd.DataFrame({"lang": key[0], "source": peers["source"], "row": list(rows)})


def audit_sources(documents: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    Returns lang, source, part, item, value, rank. Part ``pair``: every other source of the language with the
    summed difference of shares. Part ``term``: the ``top_terms`` terms that are likelier in the source than in its
    whole language. Null lang, source or text count as empty; a language without kept terms has distances of 0.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    index = term_index(texts, min_documents).checkpoint()
    postings = index.select("lang", "term", F.explode("postings").alias("at")).select("lang", "term", "at.*")
    sizes = index.groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum(F.size("postings")).alias("n_postings"),
        F.sum(F.aggregate("postings", F.lit(0).cast("long"), lambda s, x: s + x["n"])).alias("lang_total"))
    totals = postings.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(
        sizes, "lang", "left").na.fill(0).withColumn("blocks", (F.col("n_postings") / POSTINGS_PER_BLOCK).cast("int") + 1)
    groups = groups.withColumn("absent", share(F.lit(0), F.col("total"), F.col("terms"))).checkpoint()

    shares = postings.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "n", "lang_total", "terms", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"))
    peers = groups.select("lang", "source", "absent", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    rows = shares.select("lang", "block", "source", "term", "p").groupBy("lang", "block").cogroup(
        peers.groupBy("lang", "block")).applyInPandas(_block_rows, "lang string, source string, row array<long>")
    names = groups.groupBy("lang").agg(F.sort_array(F.collect_list("source")).alias("names"))
    one_way = rows.join(names, "lang").select("lang", "source", F.explode(F.arrays_zip("names", "row")).alias("peer")).select(
        "lang", "source", F.col("peer.names").alias("item"), F.col("peer.row").alias("value")).where("source <> item")
    both = one_way.unionByName(one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    pairs = both.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    in_lang = index.select("lang", "term", F.aggregate("postings", F.lit(0).cast("long"), lambda s, x: s + x["n"]).alias("lang_n"))
    terms = shares.join(in_lang, ["lang", "term"]).select(
        "lang", "source", F.col("term").alias("item"),
        (F.col("p") - share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select("*", F.lit("pair").alias("part"), rank).select(columns).unionByName(
        terms.select("*", F.lit("term").alias("part"), rank).where(F.col("rank") <= top_terms).select(columns))
