-- One edge's share of a ring's ground area.
radians(x2 - x1) * (sin(radians(y1)) + sin(radians(y2))) * pow(6371.0088e0, 2) / 2
