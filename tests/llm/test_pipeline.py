from collections import Counter

from corpus_pipeline import STAGES, run
from tests.llm.corpora import documents, make_edge_case_documents, read_table_rows
from tests.llm.test_simhash import reference_simhash_groups
from tests.support.compare import collect_rows


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, tmp_path, target):
    # Near-duplicates in the sample differ by more than two bits, so create closer ones by appending a word.
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    near_duplicates_df = sample_df.filter("n_chars > 9000").selectExpr(
        "doc_id + 9000", "text || ' end'", "lang", "source", "n_chars"
    )
    sample_df.union(near_duplicates_df).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (tmp_path / "labels.parquet").symlink_to(f"{sample_dir}/labels.parquet")

    encoded = run(spark, str(tmp_path), target).collect()
    filtered, exact_deduped, simhash_deduped, mixed = (
        collect_rows(spark.read.parquet(f"{target}/{name}")) for name, _ in STAGES[:-1]
    )
    input_rows = read_table_rows(
        tmp_path, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    assert (
        set(mixed)
        < set(simhash_deduped)
        < set(exact_deduped)
        < set(filtered)
        < set(input_rows)
    )

    retained_ids = {row[0] for row in filtered}
    confusion_matrix = Counter(
        (label, doc_id in retained_ids)
        for doc_id, label in read_table_rows(sample_dir, "labels", "doc_id", "quality")
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )
    assert sorted(exact_deduped) == sorted(
        {row[1].encode().lower(): row for row in sorted(filtered)}.values()
    )
    components = {
        component
        for _, _, component in reference_simhash_groups(
            [row[:2] for row in exact_deduped]
        )
    }
    assert sorted(row[0] for row in simhash_deduped) == sorted(components)
    assert set(Counter(mixed).values()) == {1, 2}
    assert Counter(row.doc_id for row in encoded) == Counter(row[0] for row in mixed)
    assert all(row.round_trip for row in encoded)


def test_pipeline_handles_edge_case_and_empty_tables(spark, odd_corpus_dir, tmp_path):
    for name, docs in {
        "odd": make_edge_case_documents(spark),
        "empty": documents(spark, []),
    }.items():
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        (tmp_path / name / "labels.parquet").symlink_to(
            f"{odd_corpus_dir}/labels.parquet"
        )
        encoded = run(spark, str(tmp_path / name)).collect()
        assert bool(encoded) == (name == "odd") and all(
            row.round_trip for row in encoded
        )
