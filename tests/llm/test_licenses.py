"""Tests for licence detection and inheritance. The files and their copyright lines are synthetic."""

import math
import textwrap
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forecourt.llm.licenses import (
    ALL_RIGHTS_RESERVED,
    UNKNOWN,
    scan_licenses,
    load_standard_templates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_df,
    with_conflicting_columns,
)
from tests.support.compare import values

FILES_SCHEMA = "doc_id long, path string, text string"
SAMPLE_CODE = "def area(width, height):\n    return width * height\n" * 20
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def collect_licenses(
    spark, files: dict[str, str | None], **options
) -> dict[str, tuple]:
    files_df = create_df(
        spark,
        FILES_SCHEMA,
        [(doc_id, *file) for doc_id, file in enumerate(files.items())],
    )
    result = scan_licenses(files_df.repartition(2), **options)
    assert_no_python_udfs(result)
    return {
        path: tuple(fields)
        for path, *fields in values(result, "path", "license", "origin", "stated_in")
    }


def test_detects_every_template_in_header_comment(spark):
    header = F.concat(
        F.lit("Copyright 2026 Jo Example. All rights reserved.\n\n"), "text"
    )
    files = load_standard_templates(spark).select(
        F.xxhash64("text").alias("doc_id"),
        F.col("license").alias("path"),
        F.concat(
            F.regexp_replace(header, "(?m)^", "# "), F.lit(f"\n{SAMPLE_CODE}")
        ).alias("text"),
    )
    actual = values(scan_licenses(files), "path", "license")
    assert len(actual) > 100 and [row for row in actual if row[0] != row[1]] == []


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="needs the system's copies of the standard licence texts",
)
def test_detects_verbatim_and_edited_full_license_texts(spark):
    filenames = {
        "GPL-2.0": "GPL-2",
        "GPL-3.0": "GPL-3",
        "LGPL-3.0": "LGPL-3",
        "BSD-3-Clause": "BSD",
    }
    files = {}
    for spdx_id in (*filenames, "LGPL-2.1", "Apache-2.0", "MPL-2.0", "CC0-1.0"):
        text = (SYSTEM_LICENSES_DIR / filenames.get(spdx_id, spdx_id)).read_text(
            encoding="utf-8"
        )
        edited = textwrap.fill(
            text.split("END OF TERMS")[0].replace("shall", "will"), 60
        )
        files[f"{spdx_id}/COPYING"] = text
        files[f"{spdx_id}/LICENSE"] = f"Copyright 2026 Jo Example\n{edited}"
        files[f"{spdx_id}/main.py"] = f"{SAMPLE_CODE}\n{textwrap.indent(edited, '# ')}"
    files["LGPL-3.0/both/LICENSE"] = (
        files["LGPL-3.0/COPYING"] + files["GPL-3.0/COPYING"]
    )
    assert collect_licenses(spark, files) == {
        path: (path.split("/")[0], "own", path) for path in files
    }


def test_detects_notices_at_any_position_and_ignores_incidental_mentions(spark):
    notices = {
        "MIT": SAMPLE_CODE * 2_000 + "Released under the MIT licence.",
        "CC-BY-NC-4.0": "A photo of a harbour. Licensed under CC BY-NC 4.0. It was taken at dawn.",
        "GPL-2.0": "// Distributed under the GNU General Public License version 2\n"
        + SAMPLE_CODE,
        ALL_RIGHTS_RESERVED: "A poem.\nAll Rights Reserved",
    }
    mentions = [
        "She lost her driving licence and all rights to the car.",
        "Licensed under the Harbour Licence.",
        SAMPLE_CODE,
    ]
    files = {
        **notices,
        **{f"other-{i}": text for i, text in enumerate([*mentions, *EDGE_CASE_TEXTS])},
    }
    assert collect_licenses(spark, files) == {
        path: (path, "own", path) if path in notices else (None, "none", None)
        for path in files
    }


def test_detects_notices_embedded_in_longer_sentences(spark):
    notices = {
        "This project is licensed under the MIT License.": "MIT",
        "Copyright 2020 Acme Corp, all rights reserved.": ALL_RIGHTS_RESERVED,
        "Photo by Jane Doe, licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Maps by Jo Example, released under CC BY-NC-SA 4.0 since May": "CC-BY-NC-SA-4.0",
        "Our atlas is licensed under a Creative Commons Attribution 4.0 International License by Acme.": "CC-BY-4.0",
        "Frobnicator is distributed under the Apache License, Version 2.0, see our wiki": "Apache-2.0",
        "Acme Tools, licensed under the GNU Lesser General Public License version 3, ship weekly": "LGPL-3.0",
        "Acme Tools, licensed under the GNU General Public License version 2, ship weekly": "GPL-2.0",
        "Jo compared the MIT License with several others.": None,
        "Taxis are licensed under the Harbour Act, and all rights to the pier are reserved for ferries.": None,
    }
    actual = collect_licenses(
        spark,
        {
            "LICENSE": "Licensed under the ISC License.",
            **{text: text for text in notices},
        },
    )
    assert {text: actual[text][:2] for text in notices} == {
        text: (license_id, "own") if license_id else ("ISC", "inherited")
        for text, license_id in notices.items()
    }


def test_file_inherits_from_nearest_directory_with_license_file(spark):
    files = {
        "app/LICENSE": "Licensed under the MIT License.",
        "app/src/deep/main.py": SAMPLE_CODE,
        "app/src/own.py": "# SPDX-License-Identifier: ISC",
        "app/vendor/COPYING.txt": "This work is licensed under the GPLv3.",
        "app/vendor/lib/empty.py": None,
        "app/vendor/lib/LICENSE": " ",
        "app/bought/LICENSE": "Proprietary and confidential. No use without a written agreement.",
        "app/bought/main.py": SAMPLE_CODE,
        **{
            f"app/{spdx_id}.py": f"# SPDX-License-Identifier: {spdx_id}\n{SAMPLE_CODE}"
            for spdx_id in ("BUSL-1.1", "EPL-2.0", "MIT-0")
        },
        "app/denied.py": "This file is not licensed under the MIT License.",
        "app/vendors.py": "",
        "application/main.py": SAMPLE_CODE,
    }
    assert collect_licenses(spark, files) == {
        "app/LICENSE": ("MIT", "own", "app/LICENSE"),
        "app/src/deep/main.py": ("MIT", "inherited", "app/LICENSE"),
        "app/src/own.py": ("ISC", "own", "app/src/own.py"),
        "app/vendor/COPYING.txt": ("GPL-3.0", "own", "app/vendor/COPYING.txt"),
        "app/vendor/lib/empty.py": ("GPL-3.0", "inherited", "app/vendor/COPYING.txt"),
        "app/vendor/lib/LICENSE": ("GPL-3.0", "inherited", "app/vendor/COPYING.txt"),
        "app/bought/LICENSE": (UNKNOWN, "own", "app/bought/LICENSE"),
        "app/bought/main.py": (UNKNOWN, "inherited", "app/bought/LICENSE"),
        **{
            f"app/{name}.py": (UNKNOWN, "own", f"app/{name}.py")
            for name in ("BUSL-1.1", "EPL-2.0", "MIT-0", "denied")
        },
        "app/vendors.py": ("MIT", "inherited", "app/LICENSE"),
        "application/main.py": (None, "none", None),
    }


def test_custom_templates_with_ties_nulls_and_duplicate_rows(spark):
    template_rows = [
        ("A", "share the apples kindly"),
        ("B", "share the berries fairly"),
        ("B", None),
        (None, "anything"),
    ]
    templates = create_df(spark, "license string, text string", template_rows)
    rows = [
        (1, "LICENSE-A", template_rows[0][1]),
        (2, "LICENSE-B", template_rows[1][1]),
        (3, "x/y", ""),
        (3, "x/y", ""),
    ]
    rows += [(None, "/z", None), (4, None, SAMPLE_CODE)]
    files = with_conflicting_columns(
        create_df(spark, FILES_SCHEMA, rows),
        "license passage match own directory origin",
    )
    assert values(scan_licenses(files, templates), "doc_id", "license", "origin") == [
        (None, "B", "inherited"),
        (1, "A", "own"),
        (2, "B", "own"),
        (3, "B", "inherited"),
        (4, None, "none"),
    ]


def test_headers_are_detected_by_template_vocabulary_and_scored_by_cosine_similarity(
    spark,
):
    templates = {
        "A": "share the apples kindly",
        "B": "pick the berries in the morning. leave the green berries on the bush for the birds",
    }
    headers = [
        ("A", "please share the apples kindly"),
        ("A", "apples kindly"),
        ("B", templates["B"].replace("green ", "")),
    ]

    def count_terms(text: str) -> Counter:
        words = text.replace(".", "").split()
        return Counter([*words, *pairwise(words)])

    def normalized_tfidf(text: str) -> dict:
        doc_freqs = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(n)) * math.log(3 / (doc_freqs[term] + 0.5))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(text: str, license_id: str) -> float:
        template_vector = normalized_tfidf(templates[license_id])
        return sum(
            weight * template_vector.get(term, 0)
            for term, weight in normalized_tfidf(text.removeprefix("please")).items()
        )

    files = create_df(
        spark,
        FILES_SCHEMA,
        [
            (doc_id, f"{doc_id}.py", f"# {text}\n{SAMPLE_CODE}")
            for doc_id, (_, text) in enumerate(headers)
        ],
    )
    result = scan_licenses(
        files, create_df(spark, "license string, text string", templates.items())
    )
    assert values(result, "doc_id", "license", "similarity") == [
        (
            doc_id,
            license_id,
            pytest.approx(cosine_similarity(text, license_id), abs=1e-6),
        )
        for doc_id, (license_id, text) in enumerate(headers)
    ]


def test_handles_empty_file_and_template_tables(spark):
    assert collect_licenses(spark, {}) == {}
    empty_templates = create_df(spark, "license string, text string", [])
    actual = collect_licenses(
        spark, {"LICENSE": "MIT License"}, templates=empty_templates
    )
    assert actual == {"LICENSE": (UNKNOWN, "own", "LICENSE")}
