SELECT row_var, col_var, value, printf('%.5f', value) AS label
FROM {{standardized_covariance}} AS c
