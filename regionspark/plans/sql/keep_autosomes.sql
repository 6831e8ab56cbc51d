SELECT DISTINCT chrom, region_start, region_end FROM tissue_matrix
WHERE chrom IN ('chr1','chr2','chr3','chr4','chr5','chr6','chr7','chr8','chr9','chr10','chr11',
  'chr12','chr13','chr14','chr15','chr16','chr17','chr18','chr19','chr20','chr21','chr22')
