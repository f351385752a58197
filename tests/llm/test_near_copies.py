"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

from shopsignals.llm.near_copies import cluster_near_duplicates
from tests.checking import collect_rows
from tests.llm.corpora import documents
from tests.llm.test_jaccard import make_edge_case_texts, brute_force_join


def test_clusters_match_brute_force_including_threshold_boundary(spark, either_join):
    words = [f"w{n}" for n in range(104)]
    texts = make_edge_case_texts() + [
        " ".join(part) for part in (words, words[:79], words[26:])
    ]
    clusters = sorted(collect_rows(cluster_near_duplicates(documents(spark, texts))))
    min_doc_ids = {}
    actual = [
        (doc_id, min_doc_ids.setdefault(cluster_id, doc_id))
        for doc_id, cluster_id in clusters
    ]
    assert actual == [
        (doc_id, min_doc_id) for doc_id, _, min_doc_id, _ in brute_force_join(texts)
    ]
