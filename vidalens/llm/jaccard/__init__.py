"""Exact Jaccard self-join of documents on word shingles, based on the pigeonhole principle.

Follows Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins"
(VLDB 2015). Sets are grouped into size bands, and each band hash-partitions shingles into its own
number of segments. Similar sets differ in few shingles, so given enough segments, their subsets in
at least one segment are identical or differ by a single deletion.

1. Deduplicate identical texts.
2. Build an inverted index of all subsets. Most sets have enough unique subsets to rule out any
   match. Most others have enough rare subsets to generate all their candidates.
3. Index the remaining sets with their one-deletion neighbourhoods too. These "crowded" sets have
   too many common subsets because of near duplicates or shared passages, so each selects the
   probes that return the fewest candidates.
4. Verify candidates on their actual words, in groups and tiles, without materializing pairs.
"""

from vidalens.llm.jaccard.join import drop_near_duplicates, similarity_classes

__all__ = ["drop_near_duplicates", "similarity_classes"]
