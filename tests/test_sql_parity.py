"""Every job with a plain-SQL statement of its result returns exactly what the SQL returns, on the smallest data set."""

from __future__ import annotations

import pytest

from tests.conftest import rows
from tributary.plans import cell_jobs, graph_jobs, ml_jobs, sentiment_jobs, text_jobs

CASES = [
    (text_jobs.top_words, text_jobs.TOP_WORDS_SQL),
    (text_jobs.tokenize_lines, text_jobs.TOKEN_ROWS_SQL),
    (text_jobs.tokenize_lines_keep_empty, text_jobs.KEEP_EMPTY_TOKEN_ROWS_SQL),
    (text_jobs.normalize_words, text_jobs.NORMALIZED_WORDS_SQL),
    (text_jobs.file_word_count, text_jobs.WORD_COUNTS_SQL),
    (text_jobs.normalized_word_count, text_jobs.NORMALIZED_WORD_COUNTS_SQL),
    (text_jobs.running_word_counts, text_jobs.RUNNING_WORD_COUNTS_SQL),
    (text_jobs.top_words_per_file, text_jobs.TOP_WORDS_PER_FILE_SQL),
    (text_jobs.word_file_frequency, text_jobs.WORD_FILE_FREQUENCY_SQL),
    (text_jobs.top_n_report, text_jobs.TOP_N_REPORT_SQL),
    (text_jobs.file_keywords, text_jobs.FILE_KEYWORDS_SQL),
    (text_jobs.frequent_phrases, text_jobs.FREQUENT_PHRASES_SQL),
    (text_jobs.trending_words, text_jobs.TRENDING_WORDS_SQL),
    (cell_jobs.cell_change_log, cell_jobs.CELL_CHANGE_LOG_SQL),
    (cell_jobs.create_cell_tables, cell_jobs.CREATE_CELL_TABLES_SQL),
    (cell_jobs.put_cells, cell_jobs.PUT_CELLS_SQL),
    (cell_jobs.scan_cells, cell_jobs.SCAN_CELLS_SQL),
    (cell_jobs.scan_cell_columns, cell_jobs.SCAN_CELL_COLUMNS_SQL),
    (cell_jobs.cells_to_rows, cell_jobs.CELLS_TO_ROWS_SQL),
    (cell_jobs.rejected_cell_puts, cell_jobs.REJECTED_CELL_PUTS_SQL),
    (cell_jobs.cell_version_counts, cell_jobs.CELL_VERSION_COUNTS_SQL),
    (cell_jobs.wide_row_sizes, cell_jobs.WIDE_ROW_SIZES_SQL),
    (cell_jobs.cell_table_job, cell_jobs.CELL_TABLE_JOB_SQL),
    (cell_jobs.import_named_points, cell_jobs.IMPORT_NAMED_POINTS_SQL),
    (cell_jobs.scan_cells_as_of, cell_jobs.SCAN_CELLS_AS_OF_SQL),
    (graph_jobs.adjacency_edges, graph_jobs.ADJACENCY_EDGES_SQL),
    (graph_jobs.adjacency_vertices, graph_jobs.ADJACENCY_VERTICES_SQL),
    (graph_jobs.degree_distribution, graph_jobs.DEGREE_DISTRIBUTION_SQL),
    (graph_jobs.connected_components, graph_jobs.CONNECTED_COMPONENTS_SQL),
    (graph_jobs.component_sizes, graph_jobs.COMPONENT_SIZES_SQL),
    (graph_jobs.edge_list_components, graph_jobs.EDGE_LIST_COMPONENTS_SQL),
    (graph_jobs.triangle_counts, graph_jobs.TRIANGLE_COUNTS_SQL),
    (graph_jobs.shortest_paths, graph_jobs.SHORTEST_PATHS_SQL),
    (graph_jobs.reachability_summary, graph_jobs.REACHABILITY_SUMMARY_SQL),
    (ml_jobs.parse_named_points, ml_jobs.PARSE_NAMED_POINTS_SQL),
    (ml_jobs.parse_labeled_points, ml_jobs.PARSE_LABELED_POINTS_SQL),
    (ml_jobs.parse_feature_points, ml_jobs.PARSE_FEATURE_POINTS_SQL),
    (ml_jobs.parse_libsvm_points, ml_jobs.PARSE_LIBSVM_POINTS_SQL),
    (ml_jobs.train_test_split_by_key, ml_jobs.TRAIN_TEST_SPLIT_SQL),
    (ml_jobs.naive_bayes_job, ml_jobs.NAIVE_BAYES_SQL),
    (sentiment_jobs.split_sentences, sentiment_jobs.SPLIT_SENTENCES_SQL),
    (sentiment_jobs.score_sentences, sentiment_jobs.SCORE_SENTENCES_SQL),
    (sentiment_jobs.document_sentiment, sentiment_jobs.DOCUMENT_SENTIMENT_SQL),
    (sentiment_jobs.lexicon_candidates, sentiment_jobs.LEXICON_CANDIDATES_SQL),
    (sentiment_jobs.product_complaints, sentiment_jobs.PRODUCT_COMPLAINTS_SQL),
    (sentiment_jobs.product_sentiment, sentiment_jobs.PRODUCT_SENTIMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__module__.split(".")[-1] + "." + c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, small_dir, job, sql):
    got = rows(job(spark, small_dir).collect())
    want = rows(duck.execute(sql).fetchall())
    assert got == want
