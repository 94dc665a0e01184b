"""Sources: the staged input tables, headed sheets, archive lists and text files."""
