"""Texts by which licences are recognised: short notices, the longer ones that they ask for, and full texts."""

from __future__ import annotations

from importlib.resources import files

#: Programs under a GNU licence say "program", libraries "library".
GNU_NOTICE = """This {work} is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""
GNU_LICENSES = (
    ("GPL", "General Public License", ("1", "2", "3")),
    ("LGPL", "Library General Public License", ("2",)),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("AGPL", "Affero General Public License", ("3",)),
)
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def gnu_notices() -> list[tuple[str, str]]:
    notices = []
    for short, name, versions in GNU_LICENSES:
        for version in versions:
            license = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            notices += [(license, GNU_NOTICE.format(work=work, name=name, version=version))
                        for work in ("program", "library")]
            notices.append((license, f"This work is licensed under the GNU {name}, version {version}."))
    return notices


def creative_commons_notices() -> list[tuple[str, str]]:
    """The notice, its short form, and the sentence by which each full text names itself."""
    notices = []
    for short, name in CREATIVE_COMMONS.items():
        for version, scope in CREATIVE_COMMONS_VERSIONS.items():
            license = f"CC-{short}-{version}"
            notices += [(license, f"This work is licensed under a Creative Commons {name} {version} {scope} License."),
                        (license, f"Licensed under CC {short} {version}.")]
        notices.append((f"CC-{short}-4.0", f"""By exercising the Licensed Rights (defined below), You accept and agree to
be bound by the terms and conditions of this Creative Commons {name} 4.0 International Public License"""))
    return notices


def full_texts() -> list[tuple[str, str]]:
    texts = sorted(files(__package__).joinpath("license_files").iterdir(), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in texts if f.name.endswith(".txt")]


#: (licence, text). A licence may have several texts.
LICENSE_TEXTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""),
    # The section of the AGPL that the GPL's text lacks.
    ("AGPL-3.0", """Notwithstanding any other provision of this License, if you modify the Program, your modified version
must prominently offer all users interacting with it remotely through a computer network (if your version supports such
interaction) an opportunity to receive the Corresponding Source of your version by providing access to the Corresponding
Source from a network server at no charge, through some standard or customary means of facilitating copying of
software."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("all-rights-reserved", "All rights reserved."),
    *gnu_notices(),
    *creative_commons_notices(),
    *full_texts(),
)
