"""Default templates for the license scan, as (label, text) pairs."""

# Phrases that require an exact word-for-word match.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

_GNU_NOTICE = (
    "free software: you can redistribute it and/or modify it under the terms of the GNU {} License "
    "as published by the Free Software Foundation"
)
_CREATIVE_COMMONS_NOTICE = (
    "licensed under a Creative Commons {} 4.0 International License"
)

# Standard notices and opening sentences of common licenses. These also allow fuzzy matches.
NOTICES = (
    ("agpl", _GNU_NOTICE.format("Affero General Public")),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("cc-by", _CREATIVE_COMMONS_NOTICE.format("Attribution")),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", _CREATIVE_COMMONS_NOTICE.format("Attribution-NonCommercial")),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", _CREATIVE_COMMONS_NOTICE.format("Attribution-NoDerivatives")),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", _CREATIVE_COMMONS_NOTICE.format("Attribution-ShareAlike")),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", _GNU_NOTICE.format("General Public")),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("lgpl", _GNU_NOTICE.format("Lesser General Public")),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
