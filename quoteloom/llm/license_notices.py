"""Templates for common license notices, and labelled training data generated from them."""

import random
from collections.abc import Iterator, Mapping, Sequence

UNKNOWN = "unknown"

# Excerpts from published license texts and common one-line notices, keyed by license family.
NOTICES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license"
        " agreements.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Distributed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International"
        " License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International"
        " License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International"
        " License.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation.",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL-2.0-or-later",
    ),
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Affero General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ),
    "LGPL": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the terms of the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}

# Sentences that share vocabulary with license notices but do not grant or reserve any rights.
HARD_NEGATIVES = (
    "You may not drive without a valid license, and the license must be renewed every ten years.",
    "The restaurant is licensed to sell wine under the terms of a permit from the city.",
    "She studied at MIT and later published her work on free markets.",
    "The Apache people lived in this region, and their rights were not respected.",
    "Version 2.0 of the program was released under great pressure from the general public.",
    "All seats are reserved for members, and the public may not use this entrance.",
    "Human rights apply to any person, without restriction and free of charge.",
    "The source code of the library is in this file, with documentation in binary form.",
    "The House of Commons granted permission for a creative international foundation.",
    "Mozilla and the GNU project published a new version of the software.",
    "The attribution of this work to a lesser painter is subject to debate in the public domain.",
    "Entry is permitted provided that you are obtaining a copy of the written agreements.",
    "Send the form to me and CC the contributor by 4 or later.",
    "This product is licensed under a separate agreement with its distributor.",
)


def generate_labelled_paragraphs(
    notices: Mapping[str, Sequence[str]] = NOTICES, num_variants: int = 24
) -> Iterator[dict[str, str]]:
    """Yield each notice plus variants augmented by truncation, word deletion and surrounding text.

    The unknown class contains hard negatives, augmented the same way, and random sequences of
    words sampled from the notices.
    """
    rng = random.Random(0)
    all_words = " ".join(text for texts in notices.values() for text in texts).split()

    def augment(text: str) -> str:
        words = text.split()
        trim_start, trim_end = (rng.randint(0, len(words) // 4) for _ in range(2))
        words = words[trim_start : len(words) - trim_end]
        if len(words) > 5 and rng.random() < 0.5:
            del words[rng.randrange(len(words))]
        distractors = rng.sample(HARD_NEGATIVES, rng.randrange(3))
        return " ".join([*distractors[:1], *words, *distractors[1:]])

    for family, texts in {**notices, UNKNOWN: HARD_NEGATIVES}.items():
        for text in texts:
            yield {"family": family, "text": text}
            for _ in range(num_variants):
                yield {"family": family, "text": augment(text)}
    for _ in range(num_variants * len(HARD_NEGATIVES) // 2):
        random_words = rng.choices(all_words, k=rng.randint(1, 9))
        yield {"family": UNKNOWN, "text": " ".join(random_words)}
