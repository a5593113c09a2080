"""Default patterns for licence scanning, as (label, text) pairs."""

# Phrases reported at every exact word-for-word match.
PHRASES = (
    ("cc-by", "CC BY"),
    ("gpl", "General Public License"),
    ("reserved", "All rights reserved"),
)

# The standard GNU licence notice, with a placeholder for the licence name.
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation, either version 3 of the License, "
    "or (at your option) any later version."
)
_GNU_NAMES = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}

# Creative Commons licence abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Typical one-line notices for common licences, and the opening passages of their standard texts.
TEMPLATES = (
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions",
    ),
    ("apache-2.0", "under the Apache License, Version 2.0"),
    (
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at. Unless "
        "required by applicable law or agreed to in writing, software distributed under the "
        "License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
        "either express or implied.",
    ),
    ("bsd", "under the BSD License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0", "CC0 1.0 Universal"),
    ("gfdl", "GNU Free Documentation License"),
    *(
        (label, f"under the GNU {name} Public License")
        for label, name in _GNU_NAMES.items()
    ),
    *((label, _GNU_NOTICE.format(name)) for label, name in _GNU_NAMES.items()),
    *((f"cc-{abbrev}", f"CC {abbrev} 4.0") for abbrev in _CREATIVE_COMMONS),
    *(
        (f"cc-{abbrev}", f"Creative Commons {name} 4.0")
        for abbrev, name in _CREATIVE_COMMONS.items()
    ),
)
