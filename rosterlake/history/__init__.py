"""Tables updated incrementally from the correction and change feeds."""
