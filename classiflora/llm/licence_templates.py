"""Default templates for licence scanning, keyed by SPDX identifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classiflora.sources.tables import literal_rows

# Licence names as they appear in one-line notices.
_LICENCE_NAMES = {
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC0-1.0": "CC0 1.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "ISC": "the ISC License",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
}

# Opening phrases of one-line notices.
_NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")

# SPDX suffixes that indicate whether later versions of a GNU licence apply.
_GNU_SUFFIXES = ("-only", "-or-later")

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
    "as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
    "any later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution."
)
_BSD_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission."
)

# The distinguishing paragraph of each licence or of its standard file header.
_PARAGRAPHS = {
    "AGPL-3.0": _GNU_HEADER.format(name="Affero General Public License", version=3),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}",
    "GPL-2.0": _GNU_HEADER.format(name="General Public License", version=2),
    "GPL-3.0": _GNU_HEADER.format(name="General Public License", version=3),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "LGPL-3.0": _GNU_HEADER.format(name="Lesser General Public License", version=3),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def default_templates(spark: SparkSession) -> DataFrame:
    """Return notices, SPDX tags and key paragraphs of common licences as rows of `licence` and `text`."""
    names = literal_rows(
        spark, list(_LICENCE_NAMES.items()), "licence string, name string"
    )
    prefixed_names = names.withColumn(
        "opening", F.explode(F.lit(list(_NOTICE_PREFIXES)))
    )
    notices = prefixed_names.select(
        "licence", F.concat_ws(" ", "opening", "name").alias("text")
    )
    tags = names.select(
        "licence", F.concat(F.lit("SPDX-License-Identifier: "), "licence").alias("text")
    )
    gnu = tags.filter(F.col("licence").contains("GPL")).withColumn(
        "suffix", F.explode(F.lit(list(_GNU_SUFFIXES)))
    )
    gnu_tags = gnu.select("licence", F.concat("text", "suffix").alias("text"))
    paragraphs = literal_rows(
        spark, list(_PARAGRAPHS.items()), "licence string, text string"
    )
    return notices.unionByName(tags).unionByName(gnu_tags).unionByName(paragraphs)


def read_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Read one template per text file in `folder`, using the file name without `.txt` as the licence name."""
    licence = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    return spark.read.text(folder, wholetext=True).select(
        licence.alias("licence"), F.col("value").alias("text")
    )
