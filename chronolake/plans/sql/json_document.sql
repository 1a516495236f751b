-- The JSON value of `content`, or null. Prices and quantities are put in quotes first, which keeps their spelling.
try_cast(regexp_replace(content, '("(?:quantity|unit_price)":\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g') as json)
