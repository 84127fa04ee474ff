"""Jobs for the ninety percent club: membership history, thresholds and supporting evidence."""
