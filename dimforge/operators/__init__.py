"""Modelling operators: lazy DataFrame -> DataFrame functions for cumulative
and slowly changing dimensions, property graphs, facts, date lists and
bitmasks, reduced facts, microbatch deduplication and data checks."""
