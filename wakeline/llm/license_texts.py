"""Training data for the license classifier: license names, standard license text and hard negatives."""

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

UNKNOWN = "unknown"
NO_LICENSE = "none"


@dataclass(frozen=True)
class LicenseFamily:
    """A license family, defined by the ``names`` used in notices and ``passages`` from its license text."""

    names: tuple[str, ...] = ()
    passages: tuple[str, ...] = ()

    @property
    def templates(self) -> tuple[str, ...]:
        return self.names + self.passages


def _spdx_tags(*identifiers: str) -> tuple[str, ...]:
    return tuple(f"SPDX-License-Identifier: {identifier}" for identifier in identifiers)


def _creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    """Build a Creative Commons family from (code, title) pairs, such as ("BY-SA", "Attribution-ShareAlike")."""
    prefixes = [
        prefix
        for code, title in variants
        for prefix in (f"CC {code}", f"Creative Commons {title}")
    ]
    names = tuple(
        f"{prefix} {suffix}"
        for prefix in prefixes
        for suffix in ("4.0", "3.0", "License")
    )
    return LicenseFamily(
        names,
        tuple(
            f"creativecommons.org/licenses/{code.lower()}/4.0" for code, _ in variants
        ),
    )


def _gnu_family(title: str, code: str, *versions: str) -> LicenseFamily:
    names = [f"GNU {title} License", f"GNU {code}", f"{code} License"]
    names += [
        name
        for version in versions
        for name in (f"{code}-{version}", f"{code}v{version.removesuffix('.0')}")
    ]
    grant = f"free software: you can redistribute it and/or modify it under the terms of the GNU {title} License"
    return LicenseFamily(
        tuple(names),
        (
            f"{grant} as published by the Free Software Foundation",
            *_spdx_tags(f"{code}-3.0"),
        ),
    )


# Names and distinctive sentences from the official text of widely used public licenses.
LICENSE_FAMILIES: Mapping[str, LicenseFamily] = {
    "MIT": LicenseFamily(
        ("MIT License", "MIT-style License", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
            "MIT licensed",
            "Licensed under MIT",
            *_spdx_tags("MIT"),
        ),
    ),
    "Apache": LicenseFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache Software License",
            "Apache-2.0",
        ),
        (
            "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
            *_spdx_tags("Apache-2.0"),
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD License",
            "BSD-style License",
            "BSD 3-Clause License",
            "BSD 2-Clause License",
            "New BSD License",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
            *_spdx_tags("BSD-3-Clause", "BSD-2-Clause"),
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted",
            *_spdx_tags("ISC"),
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one",
            *_spdx_tags("MPL-2.0"),
        ),
    ),
    "GPL": _gnu_family("General Public", "GPL", "2.0", "3.0"),
    "LGPL": _gnu_family("Lesser General Public", "LGPL", "2.1", "3.0"),
    "AGPL": _gnu_family("Affero General Public", "AGPL", "3.0"),
    "CC-BY": _creative_commons_family(("BY", "Attribution")),
    "CC-BY-SA": _creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "CC-BY-ND": _creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-NC": _creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
            "This work is in the public domain.",
        ),
    ),
    "proprietary": LicenseFamily(
        passages=(
            "All rights reserved.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
        )
    ),
}

# Notice sentences with a placeholder for the license name.
_NOTICE_TEMPLATES = (
    "{}",
    "Licensed under the {}.",
    "Licensed under {}.",
    "License: {}",
    "This work is licensed under a {}.",
    "This project is released under the {}; see the LICENSE file for details.",
    "Distributed under the terms of the {}, version 2 or 3 or any later version.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "This file is subject to the terms of the {}, and you may not use it except in compliance with the License.",
)
# Any license notice is expected to contain one of these phrases. Used to confirm predictions of the unknown class.
GENERIC_TEMPLATES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "published under",
    "the terms of",
    "governed by",
    "license agreement",
    "public license",
    "software license",
    "license identifier",
)
# Optional prefixes for any notice. Authors write "All rights reserved" even when they go on to grant a license.
_COPYRIGHT_PREFIXES = (
    "",
    "",
    "",
    "",
    "Copyright (c) the authors.",
    "Copyright (c) the authors. All rights reserved.",
)
# Licenses outside the known families, used as training examples for the unknown class.
_OTHER_LICENSE_NAMES = (
    "Academic Free License",
    "Artistic License 2.0",
    "Boost Software License 1.0",
    "Business Source License",
    "Eclipse Public License",
    "European Union Public License",
    "GNU Free Documentation License",
    "Open Database License",
    "SIL Open Font License",
    "vendor's end user license agreement",
    "zlib License",
)
# Ordinary sentences that share vocabulary with license notices.
_HARD_NEGATIVES = (
    "She studied at MIT and now writes software for a living.",
    "Er kommt mit dem Zug und bringt das Buch mit.",
    "The Apache helicopter landed under the bridge.",
    "Restart the Apache web server after changing this file.",
    "The authors gave a talk on copyright.",
    "He lost his driving license last year.",
    "The dog license expired, and the fine was under the limit.",
    "A licensed electrician must do this work.",
    "You need a license to fish here, and the terms are strict.",
    "The general public may use the source of the river free of charge.",
    "All seats are reserved, and human rights groups were given permission to attend.",
    "Version 2.0 of the project was released under pressure, and version 3.0 or 4.0 will follow later.",
    "A gnu grazed on the commons, a creative sight in the public park.",
    "Send a copy to me and cc the team by Monday; see the attached text for details.",
    "The domain is available to any person, subject to the following conditions.",
)


def generate_training_paragraphs(
    families: Mapping[str, LicenseFamily],
    prose: Sequence[str],
    per_class: int,
    seed: int,
) -> Iterator[tuple[str, str, str]]:
    """Yield (label, wording, context) examples: ``per_class`` for each family, and more for unknown and no license.

    Notices are augmented to resemble real documents by adding a copyright line, adding ``prose`` as context, or
    truncating them. Their words also appear out of context in negative examples, so that an isolated word does not
    cause a false positive.
    """
    rng = random.Random(seed)
    legal_texts = [
        *_NOTICE_TEMPLATES,
        *_OTHER_LICENSE_NAMES,
        *(template for family in families.values() for template in family.templates),
    ]
    legal_words = sorted(
        set(re.findall(r"\b(?:[a-z]+|\d+)\b", " ".join(legal_texts).lower()))
    )

    def sample_context() -> str:
        return rng.choice(prose if prose and rng.random() < 0.7 else _HARD_NEGATIVES)

    def sample_notice(family: LicenseFamily) -> str:
        if family.names and (not family.passages or rng.random() < 0.7):
            return rng.choice(_NOTICE_TEMPLATES).format(rng.choice(family.names))
        words = rng.choice(family.passages).split()
        if len(words) < 12 or any(word.startswith("License") for word in words):
            return " ".join(words)
        start = rng.choice([0, rng.randrange(len(words) - 8)])
        return " ".join(words[start : start + rng.choice([8, 12, len(words)])])

    for _ in range(per_class):
        for label, family in [
            *families.items(),
            *[(UNKNOWN, LicenseFamily(_OTHER_LICENSE_NAMES))] * 2,
        ]:
            yield label, f"{rng.choice(_COPYRIGHT_PREFIXES)} {sample_notice(family)}", (
                sample_context() if rng.random() < 0.3 else ""
            )
        yield NO_LICENSE, " ".join(rng.sample(_HARD_NEGATIVES, rng.randint(0, 2))), ""
        for context in ("", sample_context(), sample_context()):
            yield NO_LICENSE, "", " ".join(
                [*rng.sample(legal_words, rng.randint(0, 8)), context]
            )
