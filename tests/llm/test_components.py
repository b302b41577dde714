"""Tests for connected component labelling and bounded work per task."""

from random import Random

from stockwright.llm import tiles
from stockwright.llm.components import label_components
from stockwright.llm.near_duplicates import find_near_duplicates
from tests.llm.support import create_documents_df, generate_text, create_df
from tests.support import collect_tuples, run_with_plan_checks


def test_labels_chains_stars_and_cycles_with_min_id_using_only_joins(spark):
    ids = Random(1).sample(range(-5000, 5000), 1000)
    chain, sorted_chain, cycle, (hub, *spokes) = (
        ids[:30],
        sorted(ids[30:50]),
        ids[50:55],
        ids[55:],
    )
    edges = [
        *zip(chain, chain[1:]),
        *zip(sorted_chain, sorted_chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [(hub, spoke) for spoke in spokes] * 2 + [
        (spokes[0], hub),
        (9000, 9000),
        (9001, None),
    ]
    edges_df = create_df(spark, edges, "a long, b long")
    labelled_df = run_with_plan_checks(lambda *_: label_components(edges_df), spark, "")
    components = chain, sorted_chain, cycle, [hub, *spokes]
    assert collect_tuples(labelled_df) == sorted(
        (id_, min(component)) for component in components for id_ in component
    )


def test_deduplicates_rows_before_processing_tiles(spark, monkeypatch):
    group_sizes = []
    original_map_tiles = tiles.map_tiles

    def spy_map_tiles(tiled_df, *args):
        group_sizes.extend(
            row["count"] for row in tiled_df.groupBy("group").count().collect()
        )
        return original_map_tiles(tiled_df, *args)

    monkeypatch.setattr(tiles, "map_tiles", spy_map_tiles)
    text = generate_text(Random(2), 100)
    docs_df = create_df(
        spark, [(1, f"{text} kalo"), *[(2, text)] * 2000], "doc_id long, text string"
    )
    assert (
        collect_tuples(find_near_duplicates(docs_df), "component_id") == [(1,)] * 2001
    )
    assert max(group_sizes) == 2


def test_templated_pages_have_bounded_replication_and_no_missed_duplicates(
    spark, monkeypatch
):
    tiled_row_counts = []
    original_map_tiles = tiles.map_tiles

    def spy_map_tiles(tiled_df, *args):
        if "text" in tiled_df.columns:
            tiled_row_counts.append(tiled_df.count())
        return original_map_tiles(tiled_df, *args)

    monkeypatch.setattr(tiles, "map_tiles", spy_map_tiles)
    # Every pair of these synthetic pages has a similarity of 0.80.
    template = generate_text(Random(3), 82)
    pages = [
        " ".join([template, *(f"own{n}x{m}" for m in range(10))]) for n in range(3000)
    ]
    docs_df = create_documents_df(
        spark, [*pages, *(f"{page} more" for page in pages[:10])]
    )
    result_df = find_near_duplicates(
        docs_df, shingle_words=3, threshold=0.85, block_size=32
    )
    assert collect_tuples(result_df.filter("NOT kept"), "doc_id", "component_id") == [
        (3000 + n, n) for n in range(10)
    ]
    # Comparing all pairs of blocks would replicate each page to nearly 100 tiles.
    assert sum(tiled_row_counts) < 6 * len(pages)
