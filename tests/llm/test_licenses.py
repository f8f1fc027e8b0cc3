"""Test license detection anywhere in a file and license inheritance from parent directories."""

import textwrap

from pyspark.sql.functions import expr, lit

from tallyhouse.llm.license_notices import RIGHTS_RESERVED, TEMPLATES
from tallyhouse.llm.licenses import UNRECOGNISED, detect_licenses, scan_licenses
from tallyhouse.llm.queries import read_documents
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df, collect_rows, values

FULL_TEXT = dict(reversed(TEMPLATES))


def detect_license_names(spark, texts, **options):
    matches_per_doc = values(
        detect_licenses(documents(spark, enumerate(texts)), **options), "matches"
    )
    return [[match.license for match in matches] for matches in matches_per_doc]


def test_detects_every_template_in_rewrapped_comment(spark):
    headers = [textwrap.indent(textwrap.fill(text, 60), "# ") for _, text in TEMPLATES]
    files = [
        f"# Copyright 2020 Made Up Name\n#\n{header}\n\n{prose(1)}"
        for header in headers
    ]
    assert detect_license_names(spark, files) == [[name] for name, _ in TEMPLATES]


def test_detects_notices_at_any_position_and_ranks_grants_first(spark):
    cases = {
        f"{LONG_TEXT}\nDistributed under the MIT license": ["MIT"],
        f"{prose(1)} Licensed under CC BY-SA 4.0. {prose(2)}": ["CC-BY-SA-4.0"],
        f"All rights reserved.\n{prose(1)}\nSPDX-License-Identifier: MIT": [
            "MIT",
            RIGHTS_RESERVED,
        ],
        f"All rights reserved.\n{FULL_TEXT['BSD-3-Clause']}": ["BSD-3-Clause"],
        "She lost her driving license under the bridge, and all of the work.": [],
        "Kommst du? Mit.": [],
    }
    assert detect_license_names(spark, cases) == list(cases.values())


def test_accepts_custom_templates(spark):
    templates = [
        ("House", "for use in this house only"),
        ("Open", "anyone may use this"),
    ]
    texts = ["For use in THIS house only!", "Released under the MIT License."]
    assert detect_license_names(spark, texts, templates=templates) == [["House"], []]


def test_inherits_from_nearest_license_file(spark, like_a_cluster):
    files = {
        "a/LICENSE": (FULL_TEXT["MIT"], "MIT", "a/LICENSE"),
        "a/x.py": (prose(1), "MIT", "a/LICENSE"),
        "/a//deep/er/x.py": (None, "MIT", "a/LICENSE"),
        "a/own.py": (FULL_TEXT["Apache-2.0"], "Apache-2.0", "a/own.py"),
        "a/license.py": (prose(2), "MIT", "a/LICENSE"),
        "a/gnu/COPYING.txt": (FULL_TEXT["GPL-2.0"], "GPL-2.0", "a/gnu/COPYING.txt"),
        "a/gnu/LICENSE": (FULL_TEXT["GPL-3.0"], "GPL-3.0", "a/gnu/LICENSE"),
        "a/gnu/src/x.c": ("", "GPL-2.0", "a/gnu/COPYING.txt"),
        "a/odd/Licence.md": (prose(3), UNRECOGNISED, "a/odd/Licence.md"),
        "a/odd/x.c": (prose(4), UNRECOGNISED, "a/odd/Licence.md"),
        "ab/x.py": (prose(5), None, None),
        "top.py": (prose(6), None, None),
        None: (prose(7), None, None),
    }
    rows = [(1, path, text) for path, (text, *_) in files.items()]
    result_df = scan_licenses(
        create_df(spark, "doc_id long, path string, text string", rows * 2)
    )
    assert collect_multiset(
        result_df.select("path", "license", "stated_in", "basis")
    ) == {
        (path, name, source, source and ("own" if source == path else "inherited")): 2
        for path, (_, name, source) in files.items()
    }


def test_secondary_restrictive_license_is_reported_and_inherited(spark):
    multi_license_text = f"{FULL_TEXT['MIT']}\n{prose(1)}\nLicensed under CC BY-NC 4.0."
    files = {
        "own.py": (multi_license_text, "MIT", ["MIT", "CC-BY-NC-4.0"]),
        "a/LICENSE": (multi_license_text, "MIT", ["MIT", "CC-BY-NC-4.0"]),
        "a/b/x.py": (prose(2), "MIT", ["MIT", "CC-BY-NC-4.0"]),
        "a/own.py": (FULL_TEXT["Apache-2.0"], "Apache-2.0", ["Apache-2.0"]),
        "a/odd/LICENSE": (prose(3), UNRECOGNISED, []),
        "top.py": (prose(4), None, None),
    }
    rows = [(1, path, text) for path, (text, *_) in files.items()]
    result_df = scan_licenses(
        create_df(spark, "doc_id long, path string, text string", rows)
    )
    assert sorted(
        collect_rows(result_df.select("path", "license", "matches.license"))
    ) == sorted(
        (path, primary_license, matches)
        for path, (_, primary_license, matches) in files.items()
    )


def test_edge_case_rows_inherit_root_license(spark):
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), (500, FULL_TEXT["MIT"])])
    )
    files_df = docs.withColumn("path", expr("IF(doc_id <=> 500, 'LICENSE', 'a/b')"))
    assert collect_multiset(
        scan_licenses(files_df).select("doc_id", "license")
    ) == collect_multiset(docs.select("doc_id", lit("MIT")))
    assert scan_licenses(files_df.limit(0)).isEmpty()


def test_sample_documents_match_iff_they_contain_notices(spark, sample_dir):
    result_df = detect_licenses(read_documents(spark, sample_dir), carry=["text"])
    outcomes = collect_multiset(
        result_df.selectExpr("text RLIKE 'icense|rights reserved'", "size(matches)")
    )
    assert outcomes.keys() == {(True, 1), (False, 0)}
