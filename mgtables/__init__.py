"""mgtables: Spark jobs that turn per-sample metagenomics results into analysis-ready tables.

The package reads sample sheets, storage listings, archive member listings and the
line content of per-sample summary files, and builds from them:

* the seven combined abundance tables (LSU, SSU, go, go_slim, ips, ko, pfam) with
  coverage, missing-file and quarantine reports (``plans.combine``);
* extraction of result archives into run folders and per-sample table folders
  (``plans.extract``), or harvesting of already unpacked run trees (``plans.harvest``);
* validation, enrichment and JSON-LD crate documents for prepared runs
  (``plans.package``, ``plans.crates``);
* an incrementally maintained combined table fed by a stream (``streaming``).

Each job runs on staged input tables or on live storage (``run_*_on_storage``,
``run_extract``, ``run_harvest``): folders and archives are listed, and files
written, by Spark tasks (``sources.storage``, ``writers``). Every operator takes and
returns DataFrames; nothing that grows with the data is collected to the driver.
"""

KINDS = ("LSU", "SSU", "go", "go_slim", "ips", "ko", "pfam")
TAXONOMY_KINDS = ("LSU", "SSU")
FUNCTIONAL_KINDS = ("go", "go_slim", "ips", "ko", "pfam")
