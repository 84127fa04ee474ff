"""Analysis of where delays originate and how they propagate within and between trips."""
