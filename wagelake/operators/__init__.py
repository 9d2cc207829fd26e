"""DataFrame operators of the lake: typing, validation, joins, metrics and more."""
