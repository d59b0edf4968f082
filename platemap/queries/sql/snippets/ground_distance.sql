-- Great-circle metres from longitude and latitude ($1, $2) to ($3, $4).
2 * 6371008.8e0 * asin(sqrt(least(1, pow(sin(radians($4 - $2) / 2), 2)
    + cos(radians($2)) * cos(radians($4)) * pow(sin(radians($3 - $1) / 2), 2))))
