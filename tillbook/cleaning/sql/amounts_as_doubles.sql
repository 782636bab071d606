* REPLACE (sales::DOUBLE AS sales, discount::DOUBLE AS discount, profit::DOUBLE AS profit)
