"""Named jobs: each reads the stored tables below a data folder and returns
the DataFrame of one report or one published table."""
