"""Default licence name and notice templates for the licence scanner."""

from __future__ import annotations

import re
from dataclasses import dataclass

from gradelake.llm.words import PUNCTUATION


@dataclass(frozen=True)
class Template:
    """A text pattern that identifies the licence ``label``.

    With ``key_phrases`` it is a notice, which is fuzzy-matched but must contain every key phrase.
    Without them it is a licence name, which must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.words:
            raise ValueError(f"A template for {self.label} has no words")
        if any(
            f" {phrase} " not in f" {' '.join(self.words)} " for phrase in self.required
        ):
            raise ValueError(
                f"A template for {self.label} lacks one of its own key phrases"
            )

    @property
    def words(self) -> list[str]:
        return _split_words(self.text)

    @property
    def required(self) -> list[str]:
        """The normalised phrases that every match must contain."""
        return [
            " ".join(_split_words(phrase)) for phrase in self.key_phrases or [self.text]
        ]

    @property
    def slack(self) -> int:
        """The maximum shift, in words, that insertions and deletions may cause within a match."""
        return len(self.words) // 4 if self.key_phrases else 0


def _split_words(text: str) -> list[str]:
    return re.findall(f"[^{PUNCTUATION}]+", text.encode().lower().decode())


# The names of the four most common licence families.
FAMILY_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Names of other licences, and of more restrictive variants of the families above.
OTHER_NAMES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Sentences from the licences' published texts and recommended file headers.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        ("redistribute it", "GNU General Public"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = (*FAMILY_NAMES, *OTHER_NAMES, *NOTICES)
