"""Jobs, each a function of (spark, folder of input tables) returning a DataFrame, and the stage runners."""
