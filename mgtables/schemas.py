"""Declared schemas of the input tables.

Declaring them keeps sheet values as text (a batch label ``001`` must not become a
number) and spares the reader from inferring a schema from file footers.
"""

from __future__ import annotations

INPUT_SCHEMAS = {
    "run_info": "row_ord bigint, batch_number int, ref_code string, source_mat_id string, reads_name string, "
    "ref_code_seq string, lib_reads_seqd string",
    "tracker": "row_ord bigint, idx string, ref_code string, batch string, reads_name string, sample_type string",
    "logsheet": "row_ord bigint, ref_code string, env_package string",
    "run_track": "row_ord bigint, sheet string, ref_code string, who string, version string",
    "accessions": "row_ord bigint, batch_number int, ref_code string, ena_accession_number_run_metag string",
    "file_reports": "accession string, body string",
    "run_settings": "run_id string, run_parameter string, date_published string, missing_files array<string>",
    "archive_list": "line_no bigint, line string",
    "tree_files": "file_id bigint, root string, rel_path string, name string, size bigint, is_dir boolean, "
    "mtime timestamp",
    "file_contents": "path string, content string",
    "checksum_sidecars": "path string, text string",
    "archive_members": "member_id bigint, archive string, member_path string, size bigint, is_dir boolean, "
    "mtime timestamp",
    "taxonomy_lines": "line_id bigint, path string, line_no bigint, text string",
    "summary_lines": "line_id bigint, path string, line_no bigint, text string",
}
