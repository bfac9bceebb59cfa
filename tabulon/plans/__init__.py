"""The named jobs. Each is a function of ``(spark, root)``: it reads the tables stored under
``root`` and returns a lazy DataFrame. The ``*_SQL`` constants beside them state the same result
in plain SQL over tables of the same names, for checking."""
