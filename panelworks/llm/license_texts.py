"""Wording by which common licences are declared, by licence label."""

_GNU_NOTICE = ("it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, "
               "or (at your option) any later version.")


def _gnu(name: str, version: str) -> list[str]:
    forms = [f"licensed under the GNU {name} {word}" for word in (f"version {version}", f"v{version}")]
    return [*forms, _GNU_NOTICE.format(name, version)]


def _creative_commons(code: str, *names: str) -> list[str]:
    named = [f"licensed under a Creative Commons {name}{version} License" for name in names for version in ("", " 4.0 International", " 3.0 Unported")]
    return [f"Licensed under CC {code}", f"Licensed under CC {code} 4.0", *named]


LICENSE_TEXTS = {
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so",
    ],
    "apache-2": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
        "KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "gpl-3": _gnu("General Public License", "3"),
    "gpl-2": _gnu("General Public License", "2"),
    "gpl": ["licensed under the GNU General Public License"],
    "agpl-3": _gnu("Affero General Public License", "3"),
    "agpl": ["licensed under the GNU Affero General Public License"],
    "lgpl-3": _gnu("Lesser General Public License", "3"),
    "lgpl-2.1": _gnu("Lesser General Public License", "2.1"),
    "lgpl-2": _gnu("Library General Public License", "2"),
    "lgpl": ["licensed under the GNU Lesser General Public License"],
    "gfdl": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License",
    ],
    "mpl-2": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "epl-2": ["made available under the terms of the Eclipse Public License 2.0"],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "0bsd": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software.",
    ],
    "bsl-1": ["Distributed under the Boost Software License, Version 1.0."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "cc0": [
        "Licensed under CC0 1.0", "released under the Creative Commons CC0 1.0 Universal Public Domain Dedication",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ],
    "cc-by": _creative_commons("BY", "Attribution"),
    "cc-by-sa": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "cc-by-nd": _creative_commons("BY-ND", "Attribution-NoDerivatives", "Attribution-NoDerivs"),
    "cc-by-nc": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "cc-by-nc-sa": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "cc-by-nc-nd": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"),
}

#: Phrases that declare a licence by themselves, wherever their words stand consecutively.
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
