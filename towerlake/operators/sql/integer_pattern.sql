-- What counts as an integer; the first group leaves out surrounding white space.
'^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$'
