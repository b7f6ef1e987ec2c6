"""Test license detection on variants of license texts. All copyright holders are fictitious."""

import hashlib
import re
import textwrap
from importlib import resources

from tests.builders import make_df
from tests.compare import collect_dicts, collect_tuples
from tests.llm.corpus import documents, with_edge_case_rows
from tillwatch.llm import jobs
from tillwatch.llm.known_licenses import (
    ALL_RIGHTS_RESERVED,
    common_licenses,
    read_licenses,
)
from tillwatch.llm.licenses import find_licenses

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def test_matches_cosmetic_variants_but_not_changed_terms(spark):
    known_licenses = sorted(
        collect_tuples(common_licenses(spark)), key=lambda row: len(row[1])
    )
    mit, bsd = (
        dict(known_licenses)[name].partition("\n")[2]
        for name in ("MIT", "BSD-3-Clause")
    )
    commented = textwrap.fill(
        mit, 45, initial_indent=" * ", subsequent_indent=" * "
    ).replace("\n", "\r\n")
    cases = [
        (
            f"MIT Licence\n\nCopyright (c) 2031 A. Nobody\n\n{mit.upper()}",
            ["MIT"],
            "text",
        ),
        (
            f"/* © Nobody\n{commented.replace('sublicense', 'sub-licence').replace(' and ', ' & ')} */",
            ["MIT"],
            "text",
        ),
        (mit.replace("above copyright", "above\ncopyright"), ["MIT"], "text"),
        (
            f"(C) 2031 Nobody\nAll rights reserved.\n\n{re.sub(r'[123][.]', '*', bsd)}",
            ["BSD-3-Clause"],
            "text",
        ),
        (
            bsd.replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR"),
            ["BSD-3-Clause"],
            "text",
        ),
        (
            f"import os\n\n{commented}\n\nx = 1\n# SPDX-License-Identifier: MPL-2.0",
            ["MIT", "MPL-2.0"],
            "part",
        ),
        (mit.replace("without restriction", "with restriction"), [], None),
        ("This is not released under the MIT License.", [], None),
    ]
    result_df = find_licenses(
        documents(spark, enumerate(case[0] for case in cases))
    ).orderBy("doc_id")
    assert collect_tuples(result_df.select("licenses", "scope")) == [
        case[1:] for case in cases
    ]


def test_detects_full_text_of_long_licenses(spark):
    license_dir = resources.files("tillwatch.llm") / "license_texts"
    texts = {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in license_dir.iterdir()
    }
    assert {
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0-only",
        "GPL-3.0-only",
        "LGPL-3.0-only",
        "MPL-2.0",
    } <= set(texts)
    apache = texts["Apache-2.0"].replace(
        "[yyyy] [name of copyright owner]", "2031 A. Nobody"
    )
    cases = [
        *((text, [name], "text") for name, text in texts.items()),
        *(
            (text.upper().replace("\n", "\r\n"), [name], "text")
            for name, text in texts.items()
        ),
        (apache, ["Apache-2.0"], "text"),
        (apache.partition("APPENDIX:")[0], ["Apache-2.0"], "text"),
        (apache[apache.index("Copyright 2031") :], ["Apache-2.0"], "text"),
        (texts["MPL-2.0"].replace("royalty-free", "paid"), [], None),
    ]
    result_df = find_licenses(
        documents(spark, enumerate(case[0] for case in cases))
    ).orderBy("doc_id")
    assert collect_tuples(result_df.select("licenses", "scope")) == [
        case[1:] for case in cases
    ]


def test_handles_edge_case_documents_and_catalog_without_broadcast(spark, as_at_scale):
    license_rows = [
        ("B", "Do as you like"),
        ("A", "do, as you LIKE!"),
        ("A", "Do as you like"),
        (None, "1234"),
    ]
    schema = {"license": "string", "text": "string"}
    catalog_df = make_df(
        spark,
        (dict(zip(schema, row)) for row in [*license_rows, ("C", None), ("D", "?")]),
        schema,
    )
    rows = with_edge_case_rows(["Do as\nyou like."])
    results = collect_dicts(
        find_licenses(
            documents(spark, rows, "license", "key", "digest"),
            catalog_df,
            broadcast_bytes=0,
        )
    )

    assert len(results) == len(set(rows))
    assert {row["doc_id"]: row["licenses"] for row in results if row["scope"]} == {
        0: ["A", "B"],
        None: ["A", "B"],
    }
    digests = {row["doc_id"]: row["digest"] for row in results}
    assert digests[0] == hashlib.sha256(b"doasyoulike").hexdigest()
    assert digests[1] == digests[2] == digests[3] == hashlib.sha256(b"").hexdigest()
    assert find_licenses(documents(spark, []), catalog_df).isEmpty()
    assert collect_tuples(
        find_licenses(documents(spark, [(1, "a")]), catalog_df.limit(0)).select(
            "licenses"
        )
    ) == [([],)]


def test_reads_license_catalog_from_files(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Share it.\n\nDo not sell it.\n")
    result_df = find_licenses(
        documents(spark, [(1, "share it; do not sell it")]),
        read_licenses(spark, str(tmp_path)),
    )
    assert collect_tuples(result_df.select("licenses")) == [(["Own-1.0"],)]


def test_job_detects_notices_in_sample_data_without_python_workers(
    spark, sample_dir, sample, capsys
):
    result_df = jobs.document_licenses(spark, sample_dir)
    expected = {
        row["doc_id"]: ",".join(
            sorted(
                {NOTICES[line] for line in row["text"].splitlines() if line in NOTICES}
            )
        )
        for row in sample("documents")
    }
    assert (
        any(expected.values())
        and dict(collect_tuples(result_df.select("doc_id", "licenses"))) == expected
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|Pandas|Arrow|RDD", plan
    )
