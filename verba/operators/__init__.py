"""Relational building blocks missing from the DataFrame API as single calls."""

from verba.operators.dedup import first_by, last_by
from verba.operators.keys import dense_key, stored_key
from verba.operators.sizing import broadcast_if_small
from verba.operators.materialize import materialize
from verba.operators.components import connected_components
from verba.operators.substrings import containing

__all__ = ["first_by", "last_by", "dense_key", "stored_key", "broadcast_if_small", "connected_components", "containing",
           "materialize"]
