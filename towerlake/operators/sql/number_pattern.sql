-- What counts as a number; the first group leaves out surrounding white space.
'^[[:space:]]*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity))[[:space:]]*$'
