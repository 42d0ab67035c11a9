"""Default templates for detecting license names and notices."""

import re
from dataclasses import dataclass

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@dataclass(frozen=True)
class Template:
    """A text pattern for a license label, with required key phrases marked in {braces}.

    A match starts at the first key phrase and scores `confidence` if all words are present.
    """

    name: str
    label: str
    text: str
    confidence: float = 1.0

    def __post_init__(self) -> None:
        if (
            not self.key_phrases
            or not all(self.key_phrases)
            or not 0 < self.confidence <= 1
        ):
            raise ValueError(
                f"{self.name} needs a key phrase and a confidence of up to 1"
            )

    @property
    def words(self) -> list[str]:
        """All words in the template, in order."""
        return _terms(self.text)

    @property
    def key_phrases(self) -> list[list[str]]:
        """The words of each key phrase."""
        return [_terms(phrase) for phrase in re.findall(r"\{([^{}]*)\}", self.text)]

    @property
    def n_leading_words(self) -> int:
        """The number of words before the first key phrase."""
        return len(_terms(self.text.partition("{")[0]))


def _terms(text: str) -> list[str]:
    return _TERM.findall(text.encode().lower().decode())


# A name alone shows that a license is mentioned, not that it applies.
_MENTION_CONFIDENCE = 0.5

# Names of the four most common license families.
FAMILY_NAMES = (
    Template("gpl name", "gpl", "{GNU General Public License}", _MENTION_CONFIDENCE),
    Template("apache name", "apache", "{Apache License}", _MENTION_CONFIDENCE),
    Template("cc-by name", "cc-by", "{CC BY}", _MENTION_CONFIDENCE),
    Template("mit name", "mit", "{MIT License}", _MENTION_CONFIDENCE),
)

# Names of other licenses and variants.
OTHER_NAMES = (
    Template(
        "lgpl name", "lgpl", "{GNU Lesser General Public License}", _MENTION_CONFIDENCE
    ),
    Template(
        "agpl name", "agpl", "{GNU Affero General Public License}", _MENTION_CONFIDENCE
    ),
    Template("mpl name", "mpl", "{Mozilla Public License}", _MENTION_CONFIDENCE),
    Template("epl name", "epl", "{Eclipse Public License}", _MENTION_CONFIDENCE),
    Template(
        "cc-by long name",
        "cc-by",
        "{Creative Commons Attribution}",
        _MENTION_CONFIDENCE,
    ),
    Template(
        "cc-by-nc long name",
        "cc-by-nc",
        "{Attribution-NonCommercial}",
        _MENTION_CONFIDENCE,
    ),
    Template(
        "cc-by-sa long name",
        "cc-by-sa",
        "{Attribution-ShareAlike}",
        _MENTION_CONFIDENCE,
    ),
)

# Standard notices and the opening words of the license texts.
NOTICES = (
    Template(
        "gpl-2.0 line", "gpl-2.0", "under the GNU {General Public License, version 2}"
    ),
    Template(
        "gpl-3.0 line", "gpl-3.0", "under the GNU {General Public License, version 3}"
    ),
    *(
        Template(
            f"gpl-{version}.0 notice",
            f"gpl-{version}.0",
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the {GNU General Public License} as published by the Free Software "
            f"Foundation, either {{version {version}}} of the License, or (at your option) any "
            "later version.",
        )
        for version in (2, 3)
    ),
    Template(
        "apache-2.0 line",
        "apache-2.0",
        "Licensed under the {Apache License, Version 2.0}",
    ),
    Template("mit line", "mit", "Released {under the MIT License}"),
    Template(
        "mit text",
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "{without restriction}",
    ),
    Template(
        "bsd text",
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    Template(
        "isc text",
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    Template(
        "mpl-2.0 notice",
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    Template(
        "unlicense text",
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Template("cc0 line", "cc0", "{CC0 1.0} Universal"),
    Template("cc-by-nc line", "cc-by-nc", "Licensed under {CC BY-NC}"),
    Template("cc-by-nd line", "cc-by-nd", "Licensed under {CC BY-ND}"),
    Template("cc-by-sa line", "cc-by-sa", "Licensed under {CC BY-SA}"),
    Template(
        "reserved rights",
        "all-rights-reserved",
        "{All rights reserved}",
        _MENTION_CONFIDENCE,
    ),
)

# SPDX license identifier tags.
TAGS = tuple(
    Template(f"{label} tag", label, f"{{SPDX-License-Identifier: {label}}}")
    for label in (
        "apache-2.0",
        "bsd",
        "gpl-2.0",
        "gpl-3.0",
        "isc",
        "lgpl",
        "mit",
        "mpl-2.0",
    )
)

TEMPLATES = FAMILY_NAMES + OTHER_NAMES + NOTICES + TAGS
