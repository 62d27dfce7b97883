"""Exact search for the highest inner products, by MaxScore.

Each dimension is a term whose postings are the rows' values in it. The most that a term can add to a
query's score is known from the least and greatest value of its postings. Terms that together cannot lift
a row to the current threshold are not essential: rows are found through the essential terms alone, and
the others are probed, strongest first, only for rows that can still reach the threshold. Shards of rows
are searched apart and their results merged.

Every row with a usable vector is a candidate but those with the query's own id. An empty table or an empty
set of queries gives an empty result; repeated rows are repeated in the results.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.llm.common import stored
from geomart.llm.vectors import against_all, exact_type, first_rows, highest, unpacked

#: Rows searched under one threshold.
BLOCK = 4096

#: Terms probed before rows are judged again.
PROBED = 8

#: Room for the rounding of summed bounds.
SLACK = 1 + 1e-9


class Shard:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.blocks = []
        for at in range(0, len(ids), BLOCK):
            postings = np.ascontiguousarray(vectors[at : at + BLOCK].T)
            self.blocks.append((ids[at : at + BLOCK], postings, postings.min(axis=1), postings.max(axis=1)))

    def search(self, query: np.ndarray, own: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the highest rows other than `own`, in order."""
        best_ids, best = self.ids[:0], query[:0]
        threshold = -np.inf
        for ids, postings, least, greatest in self.blocks:
            bounds = np.maximum(np.maximum(query * least, query * greatest), 0).astype(np.float64)
            order = np.argsort(-bounds)
            # rest[i]: the most that all terms from the i-th on can add
            rest = np.append(np.cumsum(bounds[order][::-1])[::-1] * SLACK, 0)
            done = np.count_nonzero(rest[:-1] >= threshold)
            essential = order[:done]
            rows, score = np.arange(len(ids)), query[essential] @ postings[essential]
            while True:
                able = score + rest[done] >= threshold
                rows, score = rows[able], score[able]
                if done == len(order) or not len(rows):
                    break
                probed = order[done : done + PROBED]
                score = score + query[probed] @ postings[np.ix_(probed, rows)]
                done += len(probed)
            other = ids[rows] != own
            best_ids, best = np.append(best_ids, ids[rows[other]]), np.append(best, score[other])
            chosen = highest(best, best_ids, count)
            best_ids, best = best_ids[chosen], best[chosen]
            if len(best) == count:
                threshold = best[-1]
        return best_ids, best


def top_scores(queries: DataFrame, rows: DataFrame, count: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's highest rows, ties by smaller vec_id.

    Both tables come from `vectors.integer_vectors` over one table. Equal queries are asked once; different vectors
    under one id each get their ranks.
    """

    def search(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(asked) and len(found):
            wanted, vectors = unpacked(asked["packed"]), unpacked(found["packed"])
            number = exact_type(wanted, vectors)
            shard = Shard(found["vec_id"].to_numpy(), vectors.astype(number))
            for own, version, query in zip(asked["vec_id"].to_numpy(), asked["version"], wanted.astype(number)):
                ids, scores = shard.search(query, own, count)
                parts.append((np.full(len(ids), own), np.full(len(ids), version), ids, scores.astype(np.int64)))
        columns = map(np.concatenate, zip(*parts)) if parts else [np.empty(0, np.int64)] * 4
        return pd.DataFrame(dict(zip(("query_id", "version", "vec_id", "score"), columns)))

    asked = stored(queries.select("vec_id", "packed", F.xxhash64("packed").alias("version")).distinct())
    found = against_all(asked, rows, search, "query_id long, version long, vec_id long, score long")
    ranked = first_rows(found, count, ["query_id", "version"], [F.desc("score"), F.asc("vec_id")])
    return ranked.select("query_id", "rank", "vec_id", "score")
