"""Label lots as overvalued, undervalued or fairly valued relative to their peer group median."""
