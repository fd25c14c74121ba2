"""Reference phrases and templates for license detection."""

# License names mapped to their labels. Any exact phrase match counts as a mention.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# (label, text) pairs of distinctive sentences from published license texts and standard notices.
LICENSE_TEMPLATES = (
    (
        "agpl",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    ("all-rights-reserved", "All rights reserved."),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    (
        "cc-by",
        "This work is licensed under a Creative Commons Attribution International License.",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    (
        "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NonCommercial International License.",
    ),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    (
        "cc-by-nd",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives International License.",
    ),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    (
        "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution-ShareAlike International License.",
    ),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    (
        "gpl",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    (
        "lgpl",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
