"""Default license notice templates for license scanning."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The text of a license notice and the key phrases that must appear verbatim for a match."""

    label: str
    wording: str
    key_phrases: tuple[str, ...]
    is_base: bool = False


def exact_phrase_template(
    label: str, wording: str, is_base: bool = False
) -> LicenseTemplate:
    """Build a template that requires an exact match of the whole phrase."""
    return LicenseTemplate(label, wording, (wording,), is_base)


# Phrases for which every occurrence in a text is reported.
BASE_PHRASES = (
    exact_phrase_template("mit", "under the mit license", is_base=True),
    exact_phrase_template("apache-2", "apache license version 2", is_base=True),
    exact_phrase_template("cc-by-nc", "cc by nc", is_base=True),
)

# Standard headers, opening sentences and short names of widely used licenses.
NOTICES = (
    LicenseTemplate(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        ("free of charge",),
    ),
    LicenseTemplate(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        ("binary forms",),
    ),
    LicenseTemplate(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee",
        ("without fee",),
    ),
    LicenseTemplate(
        "mpl-2",
        "subject to the terms of the mozilla public license v 2 0",
        ("mozilla", "2 0"),
    ),
    LicenseTemplate(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    *(
        LicenseTemplate(
            f"gpl-{version}",
            "under the terms of the gnu general public license as published by the free software "
            f"foundation either version {version} of the license",
            ("gnu general public license", f"version {version}"),
        )
        for version in (2, 3)
    ),
    exact_phrase_template("gpl-2", "gnu general public license version 2"),
    exact_phrase_template("gpl-3", "gnu general public license version 3"),
    exact_phrase_template("lgpl", "gnu lesser general public license"),
    exact_phrase_template("agpl", "gnu affero general public license"),
    exact_phrase_template("mit", "spdx license identifier mit"),
    exact_phrase_template("apache-2", "spdx license identifier apache 2 0"),
    exact_phrase_template("cc-by", "cc by 4 0"),
    exact_phrase_template("cc-by", "creative commons attribution 4 0"),
    exact_phrase_template("cc-by-sa", "cc by sa"),
    exact_phrase_template("cc-by-sa", "creative commons attribution sharealike"),
    exact_phrase_template("cc-by-nc", "creative commons attribution noncommercial"),
    exact_phrase_template("cc-by-nd", "cc by nd"),
    exact_phrase_template("cc0", "cc0 1 0"),
    exact_phrase_template("all-rights-reserved", "all rights reserved"),
)

TEMPLATES = (*BASE_PHRASES, *NOTICES)
