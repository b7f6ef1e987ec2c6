"""Built-in licence catalogue: full licence texts, standard headers and one-line notices."""

from importlib import resources
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

# Maps each SPDX identifier to an optional title and the licence text or opening paragraph of its standard header.
_TEXTS = {
    "0BSD": ("BSD Zero Clause License", _ISC.format(condition="")),
    "Apache-2.0": ("", _APACHE_HEADER),
    "BSD-2-Clause": ("BSD 2-Clause License", _BSD.format(third_clause="")),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    ),
    "GPL-2.0-or-later": ("", _GPL_HEADER.format(version=2)),
    "GPL-3.0-or-later": ("", _GPL_HEADER.format(version=3)),
    "ISC": ("ISC License", _ISC.format(condition=_ISC_CONDITION)),
    "MIT": ("MIT License", _MIT),
    ALL_RIGHTS_RESERVED: ("", "All rights reserved."),
}

# In long licences, this line precedes a "how to apply" appendix that copies often omit.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Locates the full header quoted in each appendix: (declared licence, start marker, end marker).
_HEADER_MARKERS = {
    "Apache-2.0": ("Apache-2.0", "Licensed under", "limitations under the License."),
    "GPL-2.0-only": ("GPL-2.0-or-later", "This program is free software", "USA."),
    "GPL-3.0-only": (
        "GPL-3.0-or-later",
        "This program is free software",
        "/licenses/>.",
    ),
}

# Alternative licence names used in notices, keyed by SPDX identifier.
_LICENSE_ALIASES = {
    "AGPL-3.0-only": ("AGPLv3", "GNU Affero General Public License, version 3"),
    "Apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0-only": ("GPLv2", "GNU General Public License, version 2"),
    "GPL-3.0-only": ("GPLv3", "GNU General Public License, version 3"),
    "ISC": ("ISC License",),
    "LGPL-3.0-only": ("LGPLv3", "GNU Lesser General Public License, version 3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
}

# A notice combines one phrase from each tuple, followed by a licence name.
_NOTICE_PARTS = (
    ("", "This work is", "This file is", "This project is", "This software is"),
    ("licensed under", "released under", "distributed under", "available under"),
    ("", "a", "the", "the terms of the"),
)


def common_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue, with a ``license`` identifier and ``text`` for each known variant."""
    texts = [
        (license_id, f"{heading}\n{text}")
        for license_id, (title, text) in _TEXTS.items()
        for heading in sorted({"", title})
    ]
    spdx_tags = [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in sorted({*_TEXTS, *_LICENSE_ALIASES})
    ]
    aliases_df = _table(
        spark,
        [
            (license_id, alias)
            for license_id, aliases in _LICENSE_ALIASES.items()
            for alias in (license_id, *aliases)
        ],
    )
    prefixes = F.lit([" ".join(parts) for parts in product(*_NOTICE_PARTS)])
    notices = F.explode(
        F.transform(prefixes, lambda prefix: F.concat_ws(" ", prefix, "text"))
    )
    return _table(spark, texts + _load_full_texts() + spdx_tags).union(
        aliases_df.select("license", notices)
    )


def read_licenses(spark: SparkSession, license_dir: str) -> DataFrame:
    """Read a catalogue from a directory with one file per licence, named ``<identifier>`` or ``<identifier>.txt``."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(license_dir, wholetext=True).select(
        license_id.alias("license"), F.col("value").alias("text")
    )


def _load_full_texts() -> list[tuple[str, str]]:
    """Load each licence in ``license_texts`` with and without its appendix, plus the headers the appendices quote."""
    texts = []
    for file in sorted(
        (resources.files(__package__) / "license_texts").iterdir(),
        key=lambda file: file.name,
    ):
        license_id, text = file.name.removesuffix(".txt"), file.read_text(
            encoding="utf-8"
        )
        terms, separator, appendix = text.partition(_END_OF_TERMS)
        texts += [
            (license_id, variant)
            for variant in sorted({text, terms, terms + separator})
        ]
        if license_id in _HEADER_MARKERS:
            declared_id, start_marker, end_marker = _HEADER_MARKERS[license_id]
            texts.append(
                (
                    declared_id,
                    appendix[
                        appendix.index(start_marker) : appendix.index(end_marker)
                        + len(end_marker)
                    ],
                )
            )
    return texts


def _table(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    columns = (F.lit(list(values)) for values in zip(*rows))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.arrays_zip(*columns)))
        .toDF("license", "text")
    )
