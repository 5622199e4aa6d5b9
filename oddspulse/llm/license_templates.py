"""Licence notice templates for the scanner: standard wordings, SPDX tags and Creative Commons variants."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from string import ascii_lowercase, ascii_uppercase

# After A-Z are lower-cased, a word is a run of ASCII letters, digits and non-ASCII characters.
LICENSE_WORD = "[a-z0-9\x80-\U0010ffff]+"
GAP = "..."


def license_words(text: str) -> list[str]:
    return re.findall(
        LICENSE_WORD, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


@dataclass(frozen=True)
class Template:
    """The standard wording of a licence notice, with required {key phrases} in braces.

    The first key phrase anchors the match, and the others must be within `slack` words of their expected positions.
    An ellipsis counts as `slack` words. The last key phrase must not be followed by a word in `not_before`.
    """

    label: str
    wording: str
    slack: int = 8
    not_before: tuple[str, ...] = ()

    def __post_init__(self):
        if not self.key_phrases or not all(phrase for _, phrase in self.key_phrases):
            raise ValueError(
                f"the {self.label} template needs key phrases with words, in braces"
            )

    @property
    def words(self) -> list[str]:
        return license_words(self.wording)

    @property
    def length(self) -> int:
        return self._places(self.wording)

    @property
    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """The position and the words of each key phrase."""
        matches = re.finditer(r"\{(.*?)\}", self.wording)
        return [
            (self._places(self.wording[: match.start()]), license_words(match[1]))
            for match in matches
        ]

    def _places(self, wording: str) -> int:
        return len(license_words(wording)) + self.slack * wording.count(GAP)


# Bare licence mentions, matched wherever their words appear consecutively.
MENTIONS = (
    Template("mit", "{mit license}", slack=0),
    Template("apache", "{apache license}", slack=0),
    Template("gpl", "{general public license}", slack=0),
)

# Notices and opening sentences of common public licences, with SPDX-style labels.
WORDINGS = (
    Template("mit", "Released under the {MIT License}"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of {this software}",
    ),
    Template("apache", "Licensed under the {Apache License}"),
    Template(
        "apache-2.0", "Licensed under the {Apache License}, Version {2.0}", slack=2
    ),
    Template("gpl", "under the terms of the GNU {General Public License}"),
    Template("lgpl", "under the terms of the GNU {Lesser General Public License}"),
    Template("agpl", "under the terms of the GNU {Affero General Public License}"),
    Template("gfdl", "under the terms of the {GNU Free Documentation License}"),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification",
    ),
    Template("bsd", "Use of this source code is governed by a {BSD-style license}"),
    Template("bsd", "{SPDX-License-Identifier: BSD}"),
    Template("bsd-2-clause", "Licensed under the {BSD 2-Clause} License"),
    Template("bsd-3-clause", "Licensed under the {BSD 3-Clause} License"),
    Template(
        "isc",
        "copy, modify, and/or {distribute this software for any purpose with or without fee}",
    ),
    Template(
        "mpl-1.1",
        "The contents of this file are subject to the {Mozilla Public License} Version {1.1}",
        slack=2,
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    Template("epl", "made available under the terms of the {Eclipse Public License}"),
    Template(
        "cddl",
        "subject to the terms of the {Common Development and Distribution License}",
    ),
    Template("odbl", "made available under the {Open Database License}"),
    Template("ofl", "licensed under the {SIL Open Font License}"),
    Template("zlib", "{The origin of this software must not be misrepresented}"),
    Template("bsl-1.0", "Distributed under the {Boost Software License}, Version 1.0"),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Template("cc0", "dedicated to the public domain under {CC0 1.0} Universal"),
    Template("all-rights-reserved", "{All rights reserved}"),
)

# Common SPDX identifiers, excluding the GNU and Creative Commons attribution licences.
SPDX_IDS = """0BSD AFL-3.0 Apache-1.1 Apache-2.0 Artistic-1.0 Artistic-2.0 BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause
    BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-4-Clause BSL-1.0 BUSL-1.1 CC0-1.0 CDDL-1.0 CDDL-1.1
    CECILL-2.1 ECL-2.0 Elastic-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 ISC LPPL-1.3c MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL MS-RL
    MulanPSL-2.0 NCSA ODbL-1.0 ODC-By-1.0 OFL-1.1 OpenSSL OSL-3.0 PDDL-1.0 PostgreSQL PSF-2.0 Python-2.0 SSPL-1.0
    Unicode-3.0 Unlicense UPL-1.0 WTFPL X11 Zlib""".split()
# Common SPDX exceptions, which follow WITH.
SPDX_EXCEPTIONS = "Classpath-exception-2.0 GCC-exception-3.1 Linux-syscall-note LLVM-exception".split()
# An SPDX expression may extend up to twice this many words after its tag.
EXPRESSION_SLACK = 16

# The GNU licences with their names and versions.
GNU_LICENSES = {
    "GPL": ("General Public License", ("1.0", "2.0", "3.0")),
    "LGPL": ("Lesser General Public License", ("2.0", "2.1", "3.0")),
    "AGPL": ("Affero General Public License", ("3.0",)),
    "GFDL": ("Free Documentation License", ("1.2", "1.3")),
}

# The Creative Commons attribution licences, their versions, and the spellings of their additional conditions.
CC_VARIANTS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
CC_CONDITIONS = {
    "nc": ("NonCommercial", "Non-Commercial"),
    "sa": ("ShareAlike", "Share Alike"),
    "nd": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
}


def _spdx_templates() -> Iterator[Template]:
    """Yield templates matching each SPDX identifier directly after the tag or as a later operand in the expression."""
    gnu_ids = [
        f"{family}-{version}{suffix}"
        for family, (_, versions) in GNU_LICENSES.items()
        for version, suffix in product(versions, ("", "-only", "-or-later"))
    ]
    for name in (*SPDX_IDS, *gnu_ids):
        suffixes = (
            other.removeprefix(name)
            for other in SPDX_IDS
            if other.startswith(f"{name}-")
        )
        not_before = tuple(license_words(suffix)[0] for suffix in suffixes)
        yield Template(
            name.lower(), f"{{SPDX-License-Identifier: {name}}}", 0, not_before
        )
        yield from (
            _spdx_operand_template(operator, name, not_before)
            for operator in ("OR", "AND")
        )
    yield from (_spdx_operand_template("WITH", name) for name in SPDX_EXCEPTIONS)


def _spdx_operand_template(
    operator: str, name: str, not_before: tuple[str, ...] = ()
) -> Template:
    wording = f"{{SPDX-License-Identifier}}: {GAP} {{{operator} {name}}}"
    return Template(name.lower(), wording, EXPRESSION_SLACK, not_before)


def _gnu_templates() -> Iterator[Template]:
    for family, (name, versions) in GNU_LICENSES.items():
        for version in versions:
            label, short_version = f"{family.lower()}-{version}", version.removesuffix(
                ".0"
            )
            minor_versions = tuple(
                other[-1]
                for other in versions
                if other != version and other.startswith(f"{short_version}.")
            )
            yield Template(
                label,
                f"licensed under the {{GNU {name}}}, {{version {short_version}}}",
                2,
                minor_versions,
            )
            fsf_wording = f"{{GNU {name}}} as published by the Free Software Foundation, either {{version {short_version}}}"
            yield Template(label, fsf_wording, 2, minor_versions)


def _creative_commons_templates() -> Iterator[Template]:
    """Yield versioned and unversioned templates for each CC variant. Only the longest matching variant applies."""
    condition_words = tuple(
        sorted(
            {
                *CC_CONDITIONS,
                *(
                    license_words(s)[0]
                    for aliases in CC_CONDITIONS.values()
                    for s in aliases
                ),
            }
        )
    )
    for variant in CC_VARIANTS:
        spellings = product(
            *(CC_CONDITIONS[condition] for condition in variant.split("-")[1:])
        )
        wordings = [
            f"licensed under a {{Creative Commons Attribution {' '.join(s)} %s}} License"
            for s in spellings
        ]
        short_wording = f"Licensed under {{CC {variant} %s}}"
        for wording, version in product([short_wording, *wordings], CC_VERSIONS):
            yield Template(f"cc-{variant}-{version}", wording % version)
        yield from (
            Template(f"cc-{variant}", wording % "", not_before=condition_words)
            for wording in wordings
        )
        # Require a suffix for "cc by", which on its own could just as well refer to a carbon copy.
        suffixes = (*CC_VERSIONS, "licence", "license") if variant == "by" else ("",)
        yield from (
            Template(
                f"cc-{variant}",
                short_wording % suffix,
                not_before=() if suffix else condition_words,
            )
            for suffix in suffixes
        )


NOTICES = (
    *WORDINGS,
    *_spdx_templates(),
    *_gnu_templates(),
    *_creative_commons_templates(),
)
