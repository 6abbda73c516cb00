"""Where records come from, and how raw messages, lines and exports become typed records."""
