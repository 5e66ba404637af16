"""A small invented booking extract with one edge case per row (made up for the tests).

Row 19 has a comma inside its title, which shifts the later fields; row 22 is
a short record.
"""

FIXTURE_CSV = """\
1,Fall 2014,Oak 101,MWF,9:00AM - 9:59AM,000101,Basic Optics,40,50
2,Fall 2014,Oak 102,MWF,10:00AM - 10:59AM,000101,Basic Optics,40,50
3,Fall 2015,Oak 101,MWF,9:00AM - 9:59AM,000101,Basic Optics,30,60
4,Fall 2015,Oak 101,TR,9:00AM - 9:59AM,000101,Basic Optics,70,60
5,Fall 2014,Elm_A 1,T,Before 8:00AM,000202,Logic,10,40
6,Spring 2016,Elm_A 1,M,5:00PM - 5:59PM,000202,Logic,20,61
7,Spring 2016,Elm_A 1,M,5:00PM - 5:59PM,000203,Logic,25,64
8,Spring 2016,Oak 101,MW,5:00PM - 5:59PM,000303,Drawing 2,15,80
9,Spring 2016,Oak 102,M-F,Before 8:00AM,000101,Basic Optics,5,20
10,Spring 2016,Oak 103,MWTH,6:00PM - 6:59PM,000404,Data Ethics,8,10
11,Spring 2016,Oak 104,TR,5:00PM - 5:59PM,000404,Data Ethics,45,90
12,Spring 2016,Fir 1,ARR,Unknown,000505,Thesis,0,0
13,Summer 2016,Ash 1,MW,6:00PM - 6:59PM,000202,Logic,100,200
14,Summer 2016,Ash 2,T,6:00PM - 6:59PM,000202,Logic,50,250
15,Summer 2016,Ash 2,M,6:00PM - 6:59PM,000303,Drawing 2,10,25
16,Spring 2016,Unknown,UNKWN,Unknown,000505,Thesis,3,5
17,Spring 2016,ARR Arr,M,9:00AM - 9:59AM,000505,Thesis,3,5
18,Fall 2015,Arr,M,9:00AM - 9:59AM,000505,Thesis,3,5
19,Fall 2015,Oak 101,F,1:00PM - 1:59PM,000606,Salt, Sea and Sky,12,30
20,Fall 2005,Oak 101,W,9:00AM - 9:59AM,000101,Basic Optics,9,10
21,Winter 2017,Oak 101,UNKWN,9:00AM - 9:59AM,000101,Basic Optics,1,10
22,Fall 2015,Oak 101
"""
